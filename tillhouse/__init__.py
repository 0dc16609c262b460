"""Load raw sales sheets into an audited star schema and generate reports with Apache Spark."""

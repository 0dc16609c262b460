"""KPIs, rankings and time series over the fact, quarantine and run log tables."""

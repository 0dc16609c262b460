"""Telling rows that hold many hashed keys each what the whole table has under those keys.

Rows are stored in bundles. A bundle sums up its own records by key and sends them to the buckets of their keys. A
bucket sums up what it gets, and sends the sums that matter back. Records travel packed, one row per bundle and bucket.
Bundles and buckets are bounded in size, and however frequent a key is, a bundle sends it once per batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, shiftright

from tillhouse.llm.arrays import Batches, RaggedArray, map_partitions, run_bounds

Records = Mapping[str, np.ndarray]

# A bundle has up to 2,048 rows, and a bucket about this many records.
_BUNDLE_BITS = 11
_BUCKET_RECORDS = 1 << 19


def with_bundle_id(rows: DataFrame) -> DataFrame:
    """Give neighbouring rows the same ``bundle``. It holds only once the result is stored."""
    return rows.withColumn(
        "bundle", shiftright(monotonically_increasing_id(), _BUNDLE_BITS)
    )


@dataclass(frozen=True)
class KeyedAggregation:
    """How records with the integer ``fields`` and the same ``keys`` are summed up. ``key`` is a 64-bit hash.

    The fields in ``earliest`` are those of the record that sorts first by them, and ``totals`` reduces each other one.
    ``matters`` tells from a bundle's own sums and from those of the whole table which of these the bundle needs.
    """

    fields: Mapping[str, type]
    totals: Mapping[str, np.ufunc]
    matters: Callable[[Records, Records], np.ndarray]
    earliest: tuple[str, ...] = ()
    keys: tuple[str, ...] = ("key",)

    @property
    def schema(self) -> str:
        """That of packed records."""
        return ", ".join(
            ["bundle long", "bucket int", *(f"{name} binary" for name in self.fields)]
        )

    def packed(self, batch: pa.RecordBatch, buckets: int) -> Iterator[pa.RecordBatch]:
        """The sums of each ``bundle`` in a batch of records, as one row per bucket."""
        bundle = batch["bundle"].to_numpy()
        records = {
            name: batch[name].to_numpy().astype(kind, copy=False)
            for name, kind in self.fields.items()
        }
        for start, end in pairwise(run_bounds(bundle)):
            sums, _, _ = self._summed(
                {name: values[start:end] for name, values in records.items()}
            )
            bucket = ((sums["key"] >> 32) + (1 << 31)) * buckets >> 32
            bounds = run_bounds(bucket)
            yield self._rows(
                np.full(len(bounds) - 1, bundle[start]),
                bucket[bounds[:-1]],
                sums,
                bounds,
            )

    def replies(self, packed: DataFrame, buckets: int) -> DataFrame:
        """For each ``packed`` row, the whole table's sums that matter to its bundle."""

        def reply(batches: Batches) -> Iterator[pa.RecordBatch]:
            if not (held := list(batches)):
                return
            rows = pa.Table.from_batches(held)
            own = self._unpacked(rows)
            sums, order, sizes = self._summed(own)
            group = np.empty_like(order)
            group[order] = np.repeat(np.arange(len(sizes)), sizes)
            asked = RaggedArray.of_lengths(
                group, pc.binary_length(rows["key"]).to_numpy() // own["key"].itemsize
            )
            sent = asked.where(self.matters(own, _take_records(sums, group)))
            addresses = rows["bundle"].to_numpy(), rows["bucket"].to_numpy()
            yield self._rows(
                *addresses, _take_records(sums, sent.values), sent.offsets
            ).filter(sent.lengths > 0)

        return map_partitions(
            packed.repartitionById(buckets, col("bucket")), reply, self.schema
        )

    def informed(
        self,
        rows: DataFrame,
        replies: DataFrame,
        records: Callable[[pa.RecordBatch], Records],
        function: Callable[[pa.RecordBatch, np.ndarray, Records], dict],
        schema: str,
    ) -> DataFrame:
        """Run ``function(batch, known, sums)`` on each bundle. ``known`` indexes its ``records`` that got a sum."""

        def inform(bundle: pa.Table, received: pa.Table) -> pa.Table:
            if not len(bundle) or not len(received):
                return pa.table({})
            batch = pa.concat_batches(bundle.to_batches())
            sums = self._unpacked(received)
            place = (
                pc.index_in(self._key(records(batch)), self._key(sums))
                .fill_null(-1)
                .to_numpy()
            )
            known = np.flatnonzero(place >= 0)
            return pa.table(function(batch, known, _take_records(sums, place[known])))

        return (
            rows.groupBy("bundle")
            .cogroup(replies.groupBy("bundle"))
            .applyInArrow(inform, schema)
        )

    def _summed(self, records: Records) -> tuple[Records, np.ndarray, np.ndarray]:
        """The sums in the order of ``key``, the order of the records that goes with it, and the records per sum."""
        order = np.argsort(records["key"])
        ordered = _take_records(records, order)
        bounds = run_bounds(*(ordered[name] for name in self.keys))
        if len(self.keys) > 1 and len(bounds) > len(run_bounds(ordered["key"])):
            order = np.lexsort([records[name] for name in reversed(self.keys)])
            ordered = _take_records(records, order)
            bounds = run_bounds(*(ordered[name] for name in self.keys))

        heads = bounds[:-1]
        sizes = np.diff(bounds)
        leads = True
        sums = {name: ordered[name][heads] for name in self.keys}
        sums |= {
            name: total.reduceat(ordered[name], heads)
            for name, total in self.totals.items()
        }
        for name in self.earliest:
            sums[name] = np.minimum.reduceat(
                np.where(leads, ordered[name], np.iinfo(self.fields[name]).max), heads
            )
            if name != self.earliest[-1]:
                leads = leads & (ordered[name] == np.repeat(sums[name], sizes))
        return sums, order, sizes

    def _key(self, records: Records) -> pa.Array:
        if len(self.keys) == 1:
            return pa.array(records["key"])
        return RaggedArray.of_matrix(
            np.column_stack([records[name] for name in self.keys])
        ).to_binary()

    def _rows(
        self, bundle: np.ndarray, bucket: np.ndarray, sums: Records, bounds: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            name: RaggedArray(sums[name].astype(kind), bounds).to_binary()
            for name, kind in self.fields.items()
        }
        return pa.record_batch(
            {"bundle": bundle, "bucket": bucket.astype(np.int32), **columns}
        )

    def _unpacked(self, rows: pa.Table) -> Records:
        batch = pa.concat_batches(rows.to_batches())
        return {
            name: RaggedArray.from_binary(batch[name], kind).values
            for name, kind in self.fields.items()
        }


def bucket_count(rows: DataFrame, records: int) -> int:
    """Enough buckets for so many ``records``, and for all cores."""
    return max(
        -(-records // _BUCKET_RECORDS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _take_records(records: Records, places: np.ndarray) -> Records:
    return {name: values[places] for name, values in records.items()}

"""Incrementally update catalog tables and reports as albums and artists arrive in any order."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from refrain import schemas
from refrain.functions.fields import ALBUM_LINES, ARTIST_LINES
from refrain.functions.numbers import to_bigint, decimal_sum
from refrain.functions.sketches import estimate_distinct
from refrain.operators.artists import with_artist_details
from refrain.operators.parsing import parse_fields, parse_records
from refrain.operators.reports import album_average_score, top_scored_albums
from refrain.operators.versions import VERSION_COLUMNS, newest_versions
from refrain.plans.materialize import measure
from refrain.plans.parallel import run_concurrently
from refrain.sources.readers import with_positions
from refrain.streaming.base import StreamJob

# Artist IDs that differ only in this many low-order bits share one state entry and one Python call.
RANGE_BITS = 8


class SalesPerGenre(StreamJob):
    """Compute the album count and total sales per genre from raw album lines."""

    output_mode = "complete"
    state_partitions = 4

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        albums = parse_fields(
            stream_df, ALBUM_LINES, ["genre", "num_of_sales"]
        ).accepted
        return albums.groupBy("genre").agg(
            F.count("*").alias("n_albums"),
            decimal_sum("num_of_sales").alias("total_sales"),
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.store.replace("totals", batch_df)

    def result(self) -> DataFrame:
        return self.store.read("totals").withColumn(
            "total_sales", to_bigint(F.col("total_sales"))
        )


class AlbumSummary(StreamJob):
    """Summarize album rows as one row of counts and the year range. State is three fixed-size sketches."""

    output_mode = "complete"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.agg(
            F.count("*").alias("n_rows"),
            estimate_distinct("album_id").alias("distinct_albums"),
            estimate_distinct("artist_id").alias("distinct_artists"),
            estimate_distinct("genre").alias("distinct_genres"),
            F.min("year_of_pub").alias("min_year_of_pub"),
            F.max("year_of_pub").alias("max_year_of_pub"),
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.store.replace("summary", batch_df)

    def result(self) -> DataFrame:
        return self.store.read("summary")


class CurrentAlbums(StreamJob):
    """Maintain the latest version of each album from raw album lines.

    Each batch appends only its own albums. Older versions are dropped on compaction or on read.
    """

    def apply(self, batch_df: DataFrame) -> None:
        records, rejected = parse_records(with_positions(batch_df), ALBUM_LINES)
        deduplicate = partial(newest_versions, key="album_id")
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.store.append(
                "albums",
                deduplicate(records.select(*schemas.ALBUMS.names, *VERSION_COLUMNS)),
                deduplicate,
            ),
            lambda: self.store.append("rejected", rejected),
        )

    def result(self) -> DataFrame:
        return newest_versions(self.store.read("albums"), "album_id").drop(
            "exported_at", "file_order"
        )


class ArtistsPerCountry(StreamJob):
    """Count artists per country from raw artist lines, using each artist's latest record.

    The state store holds each artist's latest version, bucketed into ranges of 256 consecutive IDs. A batch
    only touches the buckets of its own artists, and the range size bounds the size of each state entry.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # A text file never spans batches, so line positions only need to be comparable within the file.
        is_text_source = "line_id" not in stream_df.columns
        versions = parse_fields(
            stream_df, ARTIST_LINES, ["artist_id", "country"]
        ).accepted.select(
            "artist_id",
            F.unix_micros("exported_at").alias("exported_at"),
            (F.col("file_name") if is_text_source else F.lit("")).alias("file_order"),
            F.col("_metadata.file_block_start" if is_text_source else "line_id").alias(
                "position"
            ),
            "country",
        )
        order_by = ["exported_at", "file_order", "position", "arrival"]

        def update_artist_state(
            _, batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            previous = {version[0]: version for version in zip(*state.getOption or ())}
            latest = dict(previous)
            for pdf in batches:
                for _, artist_id, *fields in pdf.to_numpy().tolist():
                    latest[artist_id] = max(
                        (artist_id, *fields), latest.get(artist_id, ())
                    )
            if latest != previous:
                state.update(tuple(map(list, zip(*latest.values()))))
                count_deltas = Counter(version[-1] for version in latest.values())
                count_deltas.subtract(version[-1] for version in previous.values())
                yield pd.DataFrame(
                    count_deltas.items(), columns=["country", "n_artists"]
                )

        candidates = _partial_deduplicate(versions, ["artist_id"], order_by).select(
            "artist_id", *order_by, "country"
        )
        buckets = candidates.select(
            F.shiftright("artist_id", RANGE_BITS).alias("range"), "*"
        ).groupBy("range")
        return buckets.applyInPandasWithState(
            update_artist_state,
            outputStructType="country string, n_artists bigint",
            stateStructType=", ".join(
                f"{name} array<{dtype}>" for name, dtype in candidates.dtypes
            ),
            outputMode=self.output_mode,
            timeoutConf=GroupStateTimeout.NoTimeout,
        )

    def apply(self, batch_df: DataFrame) -> None:
        counts_with_deltas = self.store.read("counts", like=batch_df).union(batch_df)
        counts = counts_with_deltas.groupBy("country").agg(
            F.sum("n_artists").alias("n_artists")
        )
        self.store.replace("counts", counts.where(F.col("n_artists") > 0))

    def result(self) -> DataFrame:
        return self.store.read("counts")


class TopAlbumsWithCountry(StreamJob):
    """Maintain the top ``k`` album rows with the artist's country. Albums with no matching artist keep their rank."""

    def __init__(
        self, spark: SparkSession, folder: str, artists: DataFrame, k: int = 10
    ):
        super().__init__(spark, folder)
        self.artists = artists
        self.k = k

    def apply(self, batch_df: DataFrame) -> None:
        new_scores = album_average_score(batch_df)
        previous_top_k = self.store.read("best", like=new_scores).select(
            new_scores.columns
        )
        candidates = new_scores.withColumn("new", F.lit(True)).union(
            previous_top_k.withColumn("new", F.lit(False))
        )
        top_k = measure(top_scored_albums(candidates, self.k))
        # Skip reading the artists when the top k is unchanged, as it is for most batches.
        if "best" not in self.store or not top_k.rows.where("new").isEmpty():
            self.store.replace(
                "best", with_artist_details(top_k, self.artists).drop("new")
            )

    def result(self) -> DataFrame:
        return self.store.read("best").select(
            "place", "album_id", "avg_score", "country"
        )


class TopMtvArtists(StreamJob):
    """Join raw album and artist lines to emit each stage name with an MTV score of ``score`` exactly once.

    Either side of the join may arrive first, with no limit on the delay. The state store holds each artist's
    distinct names, the qualifying artists and the names already emitted, so a batch only touches its own keys.
    """

    def __init__(self, spark: SparkSession, folder: str, score: float = 5.0):
        super().__init__(spark, folder)
        self.score = score

    def prepare(self, album_lines: DataFrame, artist_lines: DataFrame) -> DataFrame:
        albums = parse_fields(
            album_lines, ALBUM_LINES, ["album_id", "artist_id", "mtv_critic"]
        ).accepted
        artists = parse_fields(
            artist_lines, ARTIST_LINES, ["artist_id", "art_name"]
        ).accepted
        qualifying_ids = albums.where(F.col("mtv_critic") == self.score).select(
            "artist_id"
        )
        artist_names = _deduplicate_stream(artists.select("artist_id", "art_name"))
        return _deduplicate_stream(
            artist_names.join(_deduplicate_stream(qualifying_ids), "artist_id").select(
                "art_name"
            )
        )

    def apply(self, batch_df: DataFrame) -> None:
        self.store.append("announced", batch_df)

    def result(self) -> DataFrame:
        return self.store.read("announced")


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    return (
        _partial_deduplicate(stream_df, stream_df.columns)
        .drop("arrival")
        .dropDuplicates()
    )


def _partial_deduplicate(
    stream_df: DataFrame, keys: list[str], order_by: Sequence[str] = ("arrival",)
) -> DataFrame:
    """Keep the last row per key in each Arrow batch, sorted by ``order_by``. Adds ``arrival``, a per-task row index.

    Stateful operators have no map-side partial aggregation, so a hot key would otherwise overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            row_numbers = pa.array(range(offset, offset + len(batch)), pa.int64())
            table = (
                pa.table(batch)
                .append_column("arrival", row_numbers)
                .sort_by([(name, "ascending") for name in order_by])
            )
            indexed_keys = table.select(keys).append_column(
                "place", pa.array(range(len(table)), pa.int64())
            )
            yield from table.take(
                indexed_keys.group_by(keys).aggregate([("place", "max")])["place_max"]
            ).to_batches()
            offset += len(batch)

    return stream_df.mapInArrow(
        deduplicate_batches,
        stream_df.withColumn("arrival", F.lit(None).cast("bigint")).schema,
    )

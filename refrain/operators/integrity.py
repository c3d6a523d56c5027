"""Detect duplicate ids and referential integrity issues that make catalog joins fan out or drop rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def catalog_integrity(albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Return one row per ``finding`` and ``entity_id``, with total and distinct counts of the affected rows.

    The findings are repeated_album_id, repeated_artist_id, unknown_artist (albums reference an artist id
    that does not exist), album_without_artist (the artist id is null) and artist_without_albums.
    """
    album_versions = albums.groupBy(*albums.columns).count()
    artist_versions = artists.groupBy(*artists.columns).count()
    is_orphan = F.col("artist_id").isNull()
    # Count each distinct row under every id it references to avoid a join.
    artist_reference = F.when(
        is_orphan, _entity_reference("orphan", "album_id")
    ).otherwise(_entity_reference("credit", "artist_id"))
    references = album_versions.select(
        F.inline(F.array(_entity_reference("album", "album_id"), artist_reference)),
        "count",
    ).union(artist_versions.select(F.lit("artist"), "artist_id", "count"))
    roles = ("album", "orphan", "credit", "artist")
    role_counts = references.groupBy("entity_id").agg(*map(_count_by_role, roles))
    n_albums, n_orphans, n_credits, n_artists = (F.col(role).n_rows for role in roles)
    findings = F.array(
        _build_finding("repeated_album_id", n_albums > 1, "album"),
        _build_finding("repeated_artist_id", n_artists > 1, "artist"),
        _build_finding("unknown_artist", (n_credits > 0) & (n_artists == 0), "credit"),
        _build_finding("album_without_artist", n_orphans > 0, "orphan"),
        _build_finding(
            "artist_without_albums", (n_artists > 0) & (n_credits == 0), "artist"
        ),
    )
    return (
        role_counts.select("entity_id", F.inline(findings))
        .where("applies")
        .select("finding", "entity_id", "tally.n_rows", "tally.n_versions")
    )


def _entity_reference(role: str, id_column: str) -> Column:
    return F.struct(F.lit(role).alias("role"), F.col(id_column).alias("entity_id"))


def _count_by_role(role: str) -> Column:
    has_role = F.col("role") == role
    n_rows = F.sum(F.when(has_role, F.col("count")).otherwise(0))
    return F.struct(
        n_rows.alias("n_rows"), F.count_if(has_role).alias("n_versions")
    ).alias(role)


def _build_finding(name: str, condition: Column, role: str) -> Column:
    return F.struct(
        F.lit(name).alias("finding"),
        condition.alias("applies"),
        F.col(role).alias("tally"),
    )

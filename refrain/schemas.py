"""Schemas of the stored tables. Raw input files have the same columns in the same order."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ALBUMS = _schema(
    album_id=LongType(),
    artist_id=LongType(),
    album_title=StringType(),
    genre=StringType(),
    year_of_pub=IntegerType(),
    num_of_tracks=IntegerType(),
    num_of_sales=LongType(),
    rolling_stone_critic=DoubleType(),
    mtv_critic=DoubleType(),
    music_maniac_critic=DoubleType(),
)

ARTISTS = _schema(
    artist_id=LongType(),
    real_name=StringType(),
    art_name=StringType(),
    role=StringType(),
    year_of_birth=IntegerType(),
    country=StringType(),
    city=StringType(),
    email=StringType(),
    zip_code=StringType(),
)

TWEETS = _schema(user_name=StringType(), text=StringType())

# One row per unparsed line of an input file.
LINES = _schema(
    line_id=LongType(),
    file_name=StringType(),
    exported_at=TimestampType(),
    raw_line=StringType(),
)

SCORE_REQUESTS = _schema(
    request_id=LongType(), user_name=StringType(), other_name=StringType()
)

RECOMMEND_REQUESTS = _schema(
    request_id=LongType(), user_name=StringType(), k=IntegerType()
)

TABLES = {
    "albums": ALBUMS,
    "artists": ARTISTS,
    "tweets": TWEETS,
    "album_lines": LINES,
    "artist_lines": LINES,
    "tweet_lines": LINES,
    "score_requests": SCORE_REQUESTS,
    "recommend_requests": RECOMMEND_REQUESTS,
}

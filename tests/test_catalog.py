"""Test the catalog analyses on a small synthetic dataset against hand-computed results."""

import math

import pytest

from refrain import schemas
from refrain.operators import artists as by_artist
from refrain.operators import genres, integrity
from tests.support import assert_same_rows, make_df, collect_rows

ALBUMS = [
    (1, 1, "A", "Pop", 2000, 10, 100, 1.0, 2.0, 3.0),
    (2, 1, "B", "Pop", 2001, 10, 300, 3.0, 5.0, 4.0),
    (2, 1, "B", "Pop", 2003, 10, -50, 2.0, 2.0, None),
    (3, 9, "C", "Jazz", 2001, 10, 100, 4.0, 4.0, math.nan),
    (4, None, "D", None, None, 10, 7, None, None, None),
    (5, 3, "E", "Jazz", 2001, 10, None, None, 4.5, None),
]
ARTISTS = [
    {"artist_id": 1, "art_name": "Echo", "country": "Norway"},
    {"artist_id": 1, "art_name": "Zed", "country": "Chile"},
    {"artist_id": 2, "art_name": "", "country": None},
    {"artist_id": 3, "art_name": "Moss", "country": "Chile"},
]


@pytest.fixture(scope="module")
def catalog(spark):
    return make_df(spark, ALBUMS, schemas.ALBUMS), make_df(
        spark, ARTISTS, schemas.ARTISTS
    )


def test_artist_scorecard(catalog):
    expected = [
        (1, "Echo", "Chile", 3, 350, 2000, 2003, 3.0, 4.0, 1),
        (2, "", None, 0, 0, None, None, None, None, 0),
        (3, "Moss", "Chile", 1, 0, 2001, 2001, 4.5, None, 0),
    ]
    assert_same_rows(collect_rows(by_artist.artist_scorecard(*catalog)), expected)


def test_artist_rankings_per_country(catalog):
    expected_mtv_ranking = [
        ("Chile", 3, "Moss", 1, 4.5, 1),
        ("Chile", 1, "Zed", 3, 3.0, 2),
        ("Norway", 1, "Echo", 3, 3.0, 1),
    ]
    assert_same_rows(
        collect_rows(by_artist.artist_mtv_ranking(*catalog)), expected_mtv_ranking
    )
    assert collect_rows(by_artist.top_selling_artists_per_country(*catalog)) == [
        ("Chile", 1, 1, "Echo", 350)
    ]


def test_critic_agreement(catalog):
    expected = [
        ("Pop", "rolling_stone", "mtv", 3, 1, 2.0, 3.0, 1.0, math.sqrt(3) / 2),
        ("Pop", "rolling_stone", "music_maniac", 2, 0, 2.0, 3.5, 1.5, 1.0),
        ("Pop", "mtv", "music_maniac", 2, 0, 3.5, 3.5, 1.0, 1.0),
        ("Jazz", "rolling_stone", "mtv", 1, 1, 4.0, 4.0, 0.0, None),
    ]
    assert_same_rows(collect_rows(genres.critic_agreement(catalog[0])), expected)


def test_genre_sales_by_year(catalog):
    expected = [
        ("Pop", 2000, 100, 1.0, None),
        ("Pop", 2001, 300, 0.75, 200),
        ("Pop", 2003, -50, 1.0, None),
        ("Jazz", 2001, 100, 0.25, None),
    ]
    assert_same_rows(collect_rows(genres.genre_sales_by_year(catalog[0])), expected)


def test_catalog_integrity(catalog):
    expected = [
        ("repeated_album_id", 2, 2, 2),
        ("repeated_artist_id", 1, 2, 2),
        ("unknown_artist", 9, 1, 1),
        ("album_without_artist", 4, 1, 1),
        ("artist_without_albums", 2, 1, 1),
    ]
    assert_same_rows(collect_rows(integrity.catalog_integrity(*catalog)), expected)

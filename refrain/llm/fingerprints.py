"""Additive multiset fingerprints over the paragraphs of a text.

Each paragraph is hashed to a vector of 64 small integers, and a fingerprint is the sum of these vectors modulo
2**32, following Bellare and Micciancio, "A New Paradigm for Collision-free Hashing" (1997). Fingerprints are
independent of paragraph order and can be updated incrementally by adding or subtracting the changed paragraphs.
The values are zero-centered, so the sum is also a random projection that can be used to estimate similarity.

Everything is implemented as column expressions, without a shuffle. The hash is not cryptographically secure.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refrain.llm.documents import select_texts

LANES = 64
MODULUS = 2**32


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_paragraphs`` and the hex-encoded ``fingerprint`` of the full text for each row.

    Null and empty texts have an all-zero fingerprint. Duplicate rows and null ids are preserved, other columns
    are ignored, and empty input produces no rows.
    """
    text = F.col("text")
    return select_texts(docs).select(
        "doc_id",
        F.size(split_paragraphs(text)).alias("n_paragraphs"),
        to_hex(fingerprint(text)).alias("fingerprint"),
    )


def split_paragraphs(text: Column) -> Column:
    """Split text into its non-empty lines, without trimming. Null text produces an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint array, which is identical for texts with the same multiset of paragraphs."""
    zero = F.array_repeat(F.lit(0).cast("bigint"), LANES)
    return F.aggregate(
        split_paragraphs(text),
        zero,
        lambda acc, paragraph: _add_vectors(acc, _paragraph_vector(paragraph)),
        _wrap_to_int32,
    )


def add_to_fingerprint(base: Column, text: Column) -> Column:
    """Add the paragraphs of ``text`` to the fingerprint ``base``. Their insertion position doesn't matter."""
    return _wrap_to_int32(_add_vectors(base, fingerprint(text)))


def delete(base: Column, text: Column) -> Column:
    """Subtract the paragraphs of ``text`` from the fingerprint ``base``."""
    return _wrap_to_int32(
        _add_vectors(
            base, F.transform(fingerprint(text), lambda lane: -lane.cast("bigint"))
        )
    )


def total(fingerprints: Column) -> Column:
    """Aggregate a group's fingerprints into one, regardless of how its paragraphs are distributed across rows."""
    sums = [
        F.sum(fingerprints[lane].cast("decimal(38,0)")) % MODULUS
        for lane in range(LANES)
    ]
    return _wrap_to_int32(
        F.array(*[F.coalesce(lane.cast("bigint"), F.lit(0)) for lane in sums])
    )


def tanimoto_similarity(left: Column, right: Column) -> Column:
    """Return the Tanimoto coefficient of two fingerprints, clamped to [0, 1]. Only equal fingerprints score 1.

    If neither text has duplicate paragraphs, this estimates the Jaccard similarity of their paragraph sets
    with a standard error below 0.1.
    """
    dot_product = _dot(left, right)
    estimate = F.try_divide(
        dot_product, _dot(left, left) + _dot(right, right) - dot_product
    )
    return F.when(left == right, 1.0).otherwise(F.greatest(estimate, F.lit(0.0)))


def to_hex(lanes: Column) -> Column:
    hex_lanes = F.transform(
        lanes, lambda lane: F.lpad(F.hex(F.pmod(lane, F.lit(MODULUS))), 8, "0")
    )
    return F.lower(F.array_join(hex_lanes, ""))


def from_hex(hex_string: Column) -> Column:
    lanes = F.regexp_extract_all(hex_string, F.lit(".{8}"), 0)
    return _wrap_to_int32(
        F.transform(lanes, lambda lane: F.conv(lane, 16, 10).cast("bigint"))
    )


def _paragraph_vector(paragraph: Column) -> Column:
    """Hash a paragraph with eight different seeds and map each hash byte to an odd integer in [-255, 255]."""

    def hash_to_lanes(hashed: Column) -> Column:
        return F.array(
            *[
                F.shiftright(hashed, shift).bitwiseAND(255) * 2 - 255
                for shift in range(0, 64, 8)
            ]
        )

    return F.flatten(
        F.transform(
            F.array(
                *[F.xxhash64(F.lit(seed), paragraph) for seed in range(LANES // 8)]
            ),
            hash_to_lanes,
        )
    )


def _add_vectors(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x.cast("bigint") + y)


def _wrap_to_int32(lanes: Column) -> Column:
    """Reduce each lane modulo 2**32 to a signed 32-bit integer."""
    return F.transform(
        lanes,
        lambda lane: (F.pmod(lane + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2).cast(
            "int"
        ),
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

"""Lempel-Ziv phrase fingerprints: texts that compress well together get similar signatures.

Each text is parsed LZ78-style into the shortest previously unseen phrases. Its fingerprint is a
bottom-k MinHash of that phrase set, and two fingerprints estimate the Jaccard similarity of their
sets (Raff and Nicholas, 2017). Both steps are row-wise and need no shuffle.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from crankwatch.llm.columns import let, text_or_empty

SIGNATURE_SIZE = 128


def extract_lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 phrase dictionary from the code points of a text."""
    seen: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
    return seen


def _signature(text: str, size: int) -> np.ndarray:
    hashes = map(xxhash.xxh3_64_intdigest, map(str.encode, extract_lz78_phrases(text)))
    sorted_hashes = np.sort(
        (np.fromiter(hashes, np.uint64) >> np.uint64(33)).astype(np.int32)
    )
    return sorted_hashes[np.diff(sorted_hashes, prepend=-1) > 0][:size]


def phrase_fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest 31-bit phrase hashes of the full text, in ascending order.

    Identical texts get identical fingerprints. Null or empty text gets an empty one, and a text
    with fewer than ``size`` phrases keeps all hashes. Time and memory are linear in text length.
    """

    @F.arrow_udf("array<int>")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        signatures = [_signature(value.as_py(), size) for value in texts]
        return pa.array(signatures, pa.list_(pa.int32()))

    return fingerprint_texts(text_or_empty(text))


def estimate_jaccard(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Return the fraction of the union's ``size`` smallest hashes found in both fingerprints.

    The estimate is 1 for identical fingerprints, including empty ones, and 0 if only one is empty.
    """

    def overlap_ratio(min_hashes: Column) -> Column:
        num_shared = F.size(
            F.array_intersect(F.array_intersect(min_hashes, left), right)
        )
        return F.when(F.size(min_hashes) == 0, 1.0).otherwise(
            num_shared / F.size(min_hashes)
        )

    return let(
        F.slice(F.sort_array(F.array_union(left, right)), 1, size), overlap_ratio
    )


def fingerprint_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a string with eight lowercase hex digits per hash."""
    digits = F.transform(fingerprint, lambda value: F.lpad(F.hex(value), 8, "0"))
    return F.lower(F.array_join(digits, ""))

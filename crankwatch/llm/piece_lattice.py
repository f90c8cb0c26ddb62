"""Viterbi segmentation of words into pieces, using joins and Spark's built-in functions."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crankwatch.llm.columns import let
from crankwatch.llm.piece_model import PieceModel

_PIECE_SCHEMA = pa.schema(
    {
        "piece": "string",
        "id": "int32",
        "score": "double",
        "joins": pa.list_(pa.float32()),
    }
)


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` of the best segmentation of ``word`` to each distinct row.

    Every substring up to the maximum piece length is joined to the piece table, which is broadcast
    because it is only as large as the model. The matches are the edges of the word's lattice, and
    the Viterbi algorithm runs as a fold over them. Ties go to the longer final piece. A character
    not in the vocabulary falls back to its bytes or the unknown id. Words must not be empty.

    With a unigram model, a path's score is the sum of its piece scores. With a BPE model, a path is
    penalized by 1 for each adjacent pair that BPE merging would not produce. Exactly one path has
    no such pair, and it is the BPE segmentation.
    """
    pieces = words.sparkSession.createDataFrame(
        pa.table(list(zip(*model.pieces)), schema=_PIECE_SCHEMA)
    )
    internal_merge_scores = F.slice("joins", 2, F.length("piece") - 1)
    pieces = pieces.withColumn("formed", F.array_min(internal_merge_scores))
    start, end = F.col("start"), F.col("end")
    min_start = F.greatest(end - model.longest, F.lit(0))
    substrings = (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn("start", F.explode(F.sequence(min_start, end - 1)))
        .withColumn("piece", F.substring("word", start + 1, end - start))
    )
    edges = substrings.join(F.broadcast(pieces), "piece", "left").filter(
        F.col("id").isNotNull() | (end - start == 1)
    )
    score = F.coalesce("score", F.lit(model.unknown_score)).alias("score")
    sorted_edges = F.sort_array(
        F.collect_list(F.struct(end, start, "id", score, "joins", "formed"))
    )
    other_columns = [name for name in words.columns if name != "word"]
    lattices = edges.groupBy("word", *other_columns).agg(sorted_edges.alias("edges"))

    def decode_lattice(lattice: Column) -> Column:
        paths = let(
            _cumulative_edge_counts(lattice), lambda offsets: _viterbi(lattice, offsets)
        )
        return let(paths, lambda best_paths: _backtrack_ids(lattice, best_paths, model))

    return lattices.select(
        *words.columns, let(F.col("edges"), decode_lattice).alias("ids")
    )


def _cumulative_edge_counts(edges: Column) -> Column:
    """Count the sorted edges that end at or before each position in the word.

    Every character has a single-character edge, which sorts last among edges with the same end.
    """

    def cumulative_count(edge: Column, index: Column) -> Column:
        return F.when(edge["end"] - edge["start"] == 1, index + 1)

    return F.array_prepend(F.array_compact(F.transform(edges, cumulative_count)), 0)


def _edges_ending_within(edges: Column, offsets: Column, edge: Column) -> Column:
    """Return the edges ending in ``(start, end]`` of ``edge``, except its last character's edge."""
    start_offset = offsets[edge["start"]]
    return F.slice(edges, start_offset + 1, offsets[edge["end"]] - start_offset - 1)


def _viterbi(edges: Column, offsets: Column) -> Column:
    """Compute the best path to each position in the word from edges sorted by end and start.

    A fold copies its accumulator, so each path stores only its ``score`` and ``last`` edge index.
    """

    def path(score: Column, last_index: Column) -> Column:
        return F.struct(score.cast("double").alias("score"), last_index.alias("last"))

    def append_best_path(paths: Column, end: Column) -> Column:
        def relax(best: Column, index: Column) -> Column:
            edge = edges[index]
            prefix = paths[edge["start"]]
            score = prefix["score"] + edge["score"]
            overlapping = _edges_ending_within(edges, offsets, edge)
            is_penalized = _merges_across_boundary(
                overlapping, F.get(edges, prefix["last"]), edge
            )
            with_penalty = F.when(best["score"] >= score - 1, best).otherwise(
                path(score - 1, index)
            )
            new_best = F.when(best["score"] >= score, best).when(
                is_penalized, with_penalty
            )
            return new_best.otherwise(path(score, index))

        indices = F.sequence(offsets[end - 1], offsets[end] - 1)
        return F.concat(
            paths, F.array(F.aggregate(indices, path(F.lit(None), F.lit(-1)), relax))
        )

    initial_paths = F.array(path(F.lit(0.0), F.lit(-1)))
    return F.aggregate(
        F.sequence(F.lit(1), F.size(offsets) - 1), initial_paths, append_best_path
    )


def _backtrack_ids(edges: Column, paths: Column, model: PieceModel) -> Column:
    """Backtrack from the end of the word and return the token ids along the best path."""

    def step_back(indices: Column, _: Column) -> Column:
        previous = paths[edges[indices[0]]["start"]]["last"]
        return F.when(previous < 0, indices).otherwise(
            F.concat(F.array(previous), indices)
        )

    indices = F.aggregate(paths, F.array(F.element_at(paths, -1)["last"]), step_back)
    return F.flatten(
        F.transform(indices, lambda index: _edge_token_ids(edges[index], model))
    )


def _merges_across_boundary(edges: Column, left: Column, right: Column) -> Column:
    """Return whether BPE would merge across the boundary between two adjacent pieces.

    This happens if a piece spanning the boundary forms before merges within ``left`` or ``right``
    remove either of its endpoints. Merges with equal scores are applied left to right.
    """

    def merges_first(edge: Column) -> Column:
        return (
            (edge["start"] < right["start"])
            & (edge["end"] > right["start"])
            & (edge["formed"] > F.get(left["joins"], edge["start"] - left["start"]))
            & (edge["formed"] >= F.get(right["joins"], edge["end"] - right["start"]))
        )

    return left["joins"].isNotNull() & F.exists(edges, merges_first)


def _edge_token_ids(edge: Column, model: PieceModel) -> Column:
    def to_byte_ids(encoded: Column) -> Column:
        def get_byte_id(position: Column) -> Column:
            byte = F.conv(F.hex(F.substring(encoded, position, 1)), 16, 10).cast("int")
            return F.expr(f"array{tuple(model.byte_ids)}")[byte]

        return F.transform(F.sequence(F.lit(1), F.length(encoded)), get_byte_id)

    character = F.substring("word", edge["end"], 1).cast("binary")
    fallback = (
        let(character, to_byte_ids)
        if model.byte_ids
        else F.array(F.lit(model.unknown_id))
    )
    return F.when(edge["id"].isNotNull(), F.array(edge["id"])).otherwise(fallback)

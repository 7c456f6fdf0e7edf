"""Assign topics to an unlabelled corpus by clustering hashed term vectors in the JVM.

A text's vector holds the square root of its word count in each hash bucket. These vectors would
otherwise cluster by language, so each language is clustered separately, using spherical k-means
(Dhillon and Modha, 2001) over all its documents. Topics are numbered by size: 0 is a language's
most common topic, and higher ids are rarer ones.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_position,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    get,
    greatest,
    lit,
    log,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    rint,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from barloom.llm.frames import (
    array_sum,
    bind_once,
    make_temp_names,
    text_or_empty,
    with_lookup,
)
from barloom.settings import is_positive_int, require
from barloom.sources.folders import materialize

BUCKETS = 64
# Vectors are fixed-point with a norm of about UNIT, so a dot product fits in a lane of LANE_BITS
# bits. A single 64-bit multiplication then covers several centroids.
UNIT, LANE_BITS, LANES = 1024, 21, 3
# Documents sampled per topic. The most dissimilar ones become the initial centroids.
CANDIDATES_PER_TOPIC = 32


@dataclass(frozen=True)
class TopicModel:
    """A materialized table of packed centroids (`centres`) per value of the `within` column."""

    groups: DataFrame
    within: str


def hashed_terms() -> Column:
    """Return a text's count of `words` (split on ASCII whitespace) and `vector` of norm `UNIT`."""

    def build_terms(ends: Column) -> Column:
        counts = transform(ends, lambda end, i: end - zeroifnull(get(ends, i - 1) + 1))
        num_words = ends[BUCKETS - 1] - (BUCKETS - 1)
        vector = transform(
            counts, lambda n: _to_fixed_point(sqrt(n / greatest(num_words, lit(1))))
        )
        return struct(num_words.cast("long").alias("words"), vector.alias("vector"))

    def find_sentinels(codes: Column) -> Column:
        return F.filter(sequence(lit(0), size(codes) - 1), lambda i: codes[i] % 2 == 1)

    # Words get even codes and an odd sentinel ends each bucket, so sorting yields bucket counts.
    words = regexp_extract_all(lower(text_or_empty()), lit(r"\S+"), 0)
    codes = transform(words, lambda word: F.hash(word).bitwiseAND(2 * BUCKETS - 2))
    sentinels = sequence(lit(1), lit(2 * BUCKETS), lit(2))
    return bind_once(
        bind_once(sort_array(concat(codes, sentinels)), find_sentinels), build_terms
    )


def fit_topics(
    docs: DataFrame,
    terms: Column,
    topics: int = 6,
    within: str = "lang",
    min_gain: float = 0.03,
) -> TopicModel:
    """Fit up to `topics` topics for each value of the `within` column, including null.

    `terms` holds the documents' `hashed_terms`, ideally materialized because every iteration reads
    them all. Training stops once the relative improvement in fit is at most `min_gain`. Texts with
    no words are ignored, and duplicate rows all count.
    """
    require(is_positive_int(topics), "topics must be at least 1")
    require(min_gain > 0, "min_gain must be positive")
    points = docs.select(_group_key(within).alias("key"), terms.alias("terms"))
    points = points.select("key", "terms.*").where("words > 0")
    centroids = _init_centroids(points, topics)
    score = 0.0
    while True:
        joined = with_lookup(points, "entry", col("key"), centroids, col("vector"))
        topic = _nearest_centroid(col("vector"), col("entry.centres"))
        centroids = _compute_centroids(joined, topic)
        prev_score = score
        score = centroids.agg(F.sum("fit")).first()[0] or 0.0
        if score - prev_score <= abs(prev_score) * min_gain:
            return TopicModel(centroids, within)


def with_topic(
    docs: DataFrame, model: TopicModel, terms: Column | None = None, name: str = "topic"
) -> DataFrame:
    """Add or replace the column `name` with the index of the centroid nearest to the full text.

    The topic is null for texts with no words and for languages the model has not seen. Ties go to
    the lowest index. Empty input gives an empty result.
    """
    (model_col,) = make_temp_names(docs, "topic_model")

    def predict_topic(terms: Column) -> Column:
        return when(
            terms["words"] > 0,
            _nearest_centroid(terms["vector"], col(model_col)["centres"]),
        )

    topic = bind_once(hashed_terms() if terms is None else terms, predict_topic)
    joined = with_lookup(
        docs, model_col, _group_key(model.within), model.groups, col("doc_id")
    )
    return joined.withColumn(name, topic).drop(model_col)


def _group_key(group_col: str) -> Column:
    return array(col(group_col).cast("string"))


def _to_fixed_point(fraction: Column) -> Column:
    return rint(fraction * UNIT).cast("long")


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0).cast("long"), lambda acc, x: acc + x)


def _pack_centroids(centroids: Column) -> Column:
    """Bit-pack every `LANES` centroids into one vector. Unused lanes are zero, so never chosen."""

    def pack_group(vectors: Column, start: Column) -> Column:
        def pack_dimension(dim: Column) -> Column:
            lanes = (
                zeroifnull(get(vectors, start + lane)[dim]) for lane in range(LANES)
            )
            return sum(
                shiftleft(value, LANE_BITS * lane) for lane, value in enumerate(lanes)
            )

        return transform(sequence(lit(0), lit(BUCKETS - 1)), pack_dimension)

    def pack_all(vectors: Column) -> Column:
        starts = sequence(lit(0), size(vectors) - 1, lit(LANES))
        return transform(starts, lambda start: pack_group(vectors, start))

    return bind_once(centroids, pack_all).alias("centres")


def _nearest_centroid(vector: Column, packed: Column) -> Column:
    def unpack_lanes(sums: Column) -> Column:
        return array(
            *(shiftright(sums, LANE_BITS * n) % 2**LANE_BITS for n in range(LANES))
        )

    scores = flatten(
        transform(transform(packed, lambda x: _dot(x, vector)), unpack_lanes)
    )
    return bind_once(scores, lambda arr: array_position(arr, array_max(arr)) - 1).cast(
        "int"
    )


def _length(vector: Column) -> Column:
    return sqrt(array_sum(transform(vector, lambda x: x * x)))


def _normalise_vector(vector: Column) -> Column:
    return bind_once(
        _length(vector),
        lambda norm: transform(vector, lambda x: _to_fixed_point(x / norm)),
    )


def _collect_group_vectors(df: DataFrame, sort_key: Column) -> DataFrame:
    """Sum each group's `rows` and collect its few `vectors`, ordered by `sort_key`."""
    vectors = sort_array(collect_list(struct(sort_key, "vector")))["vector"]
    return df.groupBy("key").agg(F.sum("rows").alias("rows"), vectors.alias("vectors"))


def _compute_centroids(points: DataFrame, topic: Column) -> DataFrame:
    """Compute the normalised centroids and their `fit`, the gain over using a single cluster."""
    # Weight each text by sqrt(word count). Integer sums make the result independent of row order.
    points = points.withColumn("weight", rint(sqrt("words")).cast("long"))
    weighted_sum = array(
        *(expr(f"double(sum(weight * vector[{i}]))") for i in range(BUCKETS))
    )
    clusters = points.groupBy("key", topic.alias("topic")).agg(
        count("*").alias("rows"),
        F.sum("words").alias("words"),
        weighted_sum.alias("vector"),
    )
    group_sum = aggregate(
        "vectors",
        array_repeat(lit(0.0), BUCKETS),
        lambda left, right: zip_with(left, right, lambda a, b: a + b),
    )
    score = (array_sum(transform("vectors", _length)) - _length(group_sum)).alias("fit")
    centroids = _pack_centroids(transform("vectors", _normalise_vector))
    return materialize(
        _collect_group_vectors(clusters, -col("words")).select(
            "key", "rows", centroids, score
        )
    )


def _init_centroids(points: DataFrame, topics: int) -> DataFrame:
    """Sample candidates weighted by word count, then pick centroids by farthest-first traversal."""
    uniform = (shiftrightunsigned(xxhash64("vector", lit(1)), 12) + 0.5) / 2.0**52
    slot = pmod(xxhash64("vector"), lit(topics * CANDIDATES_PER_TOPIC))
    candidates = points.groupBy("key", slot.alias("slot")).agg(
        count("*").alias("rows"),
        min_by("vector", -log(uniform) / col("words")).alias("vector"),
    )

    def select_farthest_first(directions: Column) -> Column:
        def append_farthest(selected: Column, _: Column) -> Column:
            def score_candidate(direction: Column) -> Column:
                similarity = array_max(
                    transform(selected, lambda x: _dot(x, direction))
                )
                return struct(similarity, direction.alias("direction"))

            farthest = array_min(transform(directions, score_candidate))
            return array_append(selected, farthest["direction"])

        return aggregate(
            array_repeat(lit(0), topics), F.slice(directions, 1, 0), append_farthest
        )

    centroids = _pack_centroids(
        bind_once(transform("vectors", _normalise_vector), select_farthest_first)
    )
    return materialize(
        _collect_group_vectors(candidates, col("slot")).select("key", "rows", centroids)
    )

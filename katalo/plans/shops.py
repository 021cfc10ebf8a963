"""Per-shop jobs: shop documents and the statistics built on the same cleaned labels.

A shop line is a four-field category line whose shop id (field 3) is a valid
32-bit integer. Its label is lowercased, stripped of characters at or below
U+0020 and has every 'decor' match replaced by one space; the segmented jobs
then cut it into tokens with the dictionary.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from katalo.functions.segment import HAN, Segmenter
from katalo.functions.text import code_points, field, join_tokens, scrub, trim_controls
from katalo.operators.aggregate import concat_sorted_by_key, count_by
from katalo.operators.project import evaluate_once
from katalo.operators.ranking import position_within_groups, running_total_within_groups, top_n_per_group
from katalo.operators.similarity import top_k_cosine
from katalo.functions.text import fold_case, parse_int
from katalo.operators.records import CATEGORY_ARITY, four_field_lines, shop_line_rejects, shop_lines, with_fields
from katalo.plans import inputs
from katalo.session import checkpoint_dir
from katalo.plans.reference_sql import CATEGORY_FIELDS, SEGMENT_PATTERN, SHOP_LINES_CTES, STRICT_INT
from katalo.sources.sinks import through_scratch

SHARDS = 3
CHUNK_TOKENS = 1000


def cleaned_label(fields: str = "fields", patterns: Sequence[str] = (), case_sensitive: bool = False):
    """Field 4 lowercased (unless ``case_sensitive``), stripped at both ends, each pattern match -> one space."""
    return scrub(trim_controls(fold_case(field(fields, 3), case_sensitive)), patterns, " ")


def cleaned_shop_lines(lines: DataFrame, patterns: Sequence[str], case_sensitive: bool = False,
                       on_error: str = "drop") -> DataFrame:
    """Accepted shop lines with ``shop_id``, ``category`` and ``parent`` texts and cleaned ``label``.

    ``on_error='drop'`` sets lines with a bad shop id aside (see
    :func:`katalo.operators.records.shop_line_rejects`); ``'fail'`` stops the
    job at the first one.
    """
    if on_error == "fail":
        four = four_field_lines(lines)
        bad = parse_int(field("fields", 2), "int").isNull()
        lines = four.where(
            F.when(bad, F.raise_error(F.concat(F.lit("invalid shop id in line: "), F.col("line")))).isNull()
        ).drop("fields")
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    accepted = shop_lines(lines).select(
        "line_id",
        "shop_id",
        field("fields", 0).alias("category"),
        field("fields", 1).alias("parent"),
        "fields",
    )
    return evaluate_once(accepted, label=cleaned_label("fields", patterns, case_sensitive)).drop("fields")


def parsed_shop_lines(lines: DataFrame, patterns: Sequence[str], place: Sequence[str]) -> DataFrame:
    """Four-field lines with the columns ``place``, ``shop_id`` and cleaned ``label``, or the raw ``line`` where the shop id is bad."""
    four = four_field_lines(lines).select(*place, "line", parse_int(field("fields", 2), "int").alias("shop_id"), "fields")
    good = F.col("shop_id").isNotNull()
    cleaned = evaluate_once(four, label=F.when(good, cleaned_label("fields", patterns)))
    return cleaned.select(*place, "shop_id", "label", F.when(~good, F.col("line")).alias("line"))


def segmented_shop_lines(lines: DataFrame, patterns: Sequence[str], seg: Segmenter) -> DataFrame:
    """Cleaned shop lines with ``tokens``, the segmented label."""
    return evaluate_once(cleaned_shop_lines(lines, patterns), tokens=seg("label"))


def shop_documents(lines: DataFrame, patterns: Sequence[str], seg: Segmenter | None,
                   case_sensitive: bool = False, on_error: str = "drop") -> DataFrame:
    """One document per shop: its lines' pieces sorted by bytes, joined by spaces, repeats kept.

    A piece is the segmented label joined by spaces, or the cleaned label
    itself when ``seg`` is None. Empty pieces are skipped; a shop with only
    empty pieces gets ''.
    """
    return documents_from_cleaned(cleaned_shop_lines(lines, patterns, case_sensitive, on_error), seg)


def documents_from_cleaned(cleaned: DataFrame, seg: Segmenter | None) -> DataFrame:
    """Shop documents from accepted lines that already carry ``shop_id`` and cleaned ``label``."""
    piece = join_tokens(seg("label")) if seg is not None else F.col("label")
    return concat_sorted_by_key(cleaned.select("shop_id", piece.alias("piece")), "shop_id", "piece", "document")


def document_chunks(cleaned: DataFrame, seg: Segmenter, size: int = CHUNK_TOKENS) -> DataFrame:
    """The tokens of every shop document in numbered chunks of ``size``, from accepted lines with ``shop_id`` and cleaned ``label``.

    A chunk's text is its tokens joined by spaces, and a shop's chunks joined by
    spaces are its document. A shop without tokens has one empty chunk. No task
    holds a whole document: running totals over the sorted pieces tell which
    chunks each piece and its repeats fall into.
    """
    labels = cleaned.groupBy("shop_id", "label").agg(F.count(F.lit(1)).alias("n"))
    pieces = (evaluate_once(labels, tokens=seg("label")).groupBy("shop_id", join_tokens("tokens").alias("piece"), "tokens")
              .agg(F.sum("n").alias("n")).withColumn("length", F.size("tokens") * F.col("n")))
    placed = through_scratch(running_total_within_groups(pieces, "shop_id", ["piece", "tokens"], "length", "first"), "pieces")
    full = placed.where("length > 0")
    last = F.col("first") + F.col("length") - 1
    parts = full.withColumn("chunk_no", F.explode(F.sequence(F.floor(F.col("first") / size), F.floor(last / size))))
    low = F.greatest(F.col("chunk_no") * size, "first")
    high = F.least(F.col("chunk_no") * size + size - 1, last)
    own = F.transform(F.sequence(low - F.col("first"), high - F.col("first")), lambda i: F.get("tokens", (i % F.size("tokens")).cast("int")))
    chunks = parts.groupBy("shop_id", "chunk_no").agg(F.array_sort(F.collect_list(F.struct(low.alias("low"), own.alias("tokens")))).alias("parts"))
    tokens = F.flatten("parts.tokens")
    empty = placed.groupBy("shop_id").agg(F.sum("length").alias("length")).where("length = 0")
    return chunks.select("shop_id", "chunk_no", F.size(tokens).alias("tokens"), F.array_join(tokens, " ").alias("text")).union(
        empty.select("shop_id", F.lit(0).cast("bigint"), F.lit(0), F.lit("")))


def shop_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return shop_documents(inputs.category_lines(spark, data_dir), decor, inputs.segmenter(spark, data_dir))


def shop_documents_unsegmented_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return shop_documents(inputs.category_lines(spark, data_dir), decor, None)


def shop_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-field lines the shop jobs set aside because field 3 is not a valid 32-bit shop id."""
    return shop_line_rejects(inputs.category_lines(spark, data_dir))


def shard_of(shop_id, shards: int = SHARDS):
    """The output file of a shop: (id AND 0x7fffffff) mod shards, on the 32-bit value."""
    return (F.col(shop_id).cast("int").bitwiseAND(F.lit(0x7FFFFFFF)) % F.lit(shards)).cast("int")


def shop_shards(shops: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and 1-based position (shops ascending) of every shop in its output file."""
    with_shard = shops.select("shop_id").distinct().withColumn("shard", shard_of("shop_id", shards))
    return position_within_groups(with_shard, "shard", "shop_id", "position").select(
        "shop_id", "shard", F.col("position").cast("bigint")
    )


def shop_document_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shop_shards(shop_lines(inputs.category_lines(spark, data_dir)))


def shop_label_counts(lines: DataFrame, patterns: Sequence[str]) -> DataFrame:
    return count_by(cleaned_shop_lines(lines, patterns), "shop_id", "label")


def shop_label_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return shop_label_counts(inputs.category_lines(spark, data_dir), decor)


def top_labels_per_shop_job(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    counts = shop_label_counts(inputs.category_lines(spark, data_dir), decor)
    ranked = top_n_per_group(counts, ["shop_id"], n, [F.desc("cnt"), F.asc("label")])
    return ranked.select("shop_id", F.col("rank").cast("int"), "label", "cnt")


def shop_profile(lines: DataFrame, patterns: Sequence[str], seg: Segmenter) -> DataFrame:
    """Lines, distinct categories and labels, root lines, tokens and distinct tokens per shop."""
    checkpoint_dir(lines.sparkSession)
    groups = cleaned_shop_lines(lines, patterns).groupBy("shop_id", "label", "category", (F.col("parent") == "0").alias("root")).agg(
        F.count(F.lit(1)).alias("n")
    ).checkpoint()
    base = groups.groupBy("shop_id").agg(
        F.sum("n").alias("lines"),
        F.count_distinct("category").alias("categories"),
        F.count_distinct("label").alias("labels"),
        F.sum(F.when(F.col("root"), F.col("n")).otherwise(0)).alias("root_lines"),
    )
    labels = evaluate_once(groups.groupBy("shop_id", "label").agg(F.sum("n").alias("n")), tokens=seg("label"))
    words = labels.select("shop_id", "n", F.explode("tokens").alias("token")).groupBy("shop_id", "token").agg(F.sum("n").alias("n"))
    tokens = words.groupBy("shop_id").agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct_tokens"))
    return base.join(tokens, "shop_id", "left").select(
        "shop_id", "lines", "categories", "labels", "root_lines",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("tokens", "distinct_tokens")),
    )


def shop_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return shop_profile(inputs.category_lines(spark, data_dir), decor, inputs.segmenter(spark, data_dir))


def shop_tokens(lines: DataFrame, patterns: Sequence[str], seg: Segmenter) -> DataFrame:
    """One row per token occurrence of every accepted shop line: ``shop_id``, ``token``."""
    return segmented_shop_lines(lines, patterns, seg).select("shop_id", F.explode("tokens").alias("token"))


def token_shop_frequency(tokens: DataFrame) -> DataFrame:
    per_shop = tokens.groupBy("token", "shop_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_shop.groupBy("token").agg(
        F.count(F.lit(1)).alias("shops"), F.sum("_n").alias("occurrences")
    )


def token_shop_frequency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    toks = shop_tokens(inputs.category_lines(spark, data_dir), decor, inputs.segmenter(spark, data_dir))
    return token_shop_frequency(toks)


def token_weights(tokens: DataFrame) -> DataFrame:
    """tf-idf weight of each (shop, token): tf = share of the shop's tokens, idf = ln(N / df)."""
    checkpoint_dir(tokens.sparkSession)
    counts = tokens.groupBy("shop_id", "token").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    totals = counts.groupBy("shop_id").agg(F.sum("_n").alias("_total"))
    doc_freq = counts.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    n_shops = totals.agg(F.count(F.lit(1))).scalar()
    tf = F.col("_n") / F.col("_total")
    return (
        counts.join(totals, "shop_id")
        .join(doc_freq, "token")
        .select(
            "shop_id",
            "token",
            tf.alias("tf"),
            "df",
            (tf * F.ln(n_shops / F.col("df"))).alias("weight"),
        )
    )


def shop_token_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    toks = shop_tokens(inputs.category_lines(spark, data_dir), decor, inputs.segmenter(spark, data_dir))
    return token_weights(toks)


def similar_shops(weights: DataFrame, k: int = 5) -> DataFrame:
    """For every shop, the k other shops with the most similar token-weight vectors (cosine)."""
    out = top_k_cosine(weights, "shop_id", "token", "weight", k)
    return out.select(
        F.col("shop_id").cast("int"), "rank", F.col("other_shop_id").cast("int"), "similarity"
    )


def similar_shops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    toks = shop_tokens(inputs.category_lines(spark, data_dir), decor, inputs.segmenter(spark, data_dir))
    return similar_shops(token_weights(toks))


def line_counters(lines: DataFrame, patterns: Sequence[str], seg: Segmenter) -> DataFrame:
    """Totals over all category lines: read, null, four-field, bad shop id, accepted, tokens."""
    parsed = with_fields(lines.select("line"), "line")
    four = F.col("line").isNotNull() & (F.size("fields") == CATEGORY_ARITY)
    shop_ok = parse_int(field("fields", 2), "int").isNotNull()
    accepted = four & shop_ok
    n_tokens = F.when(accepted, F.size(seg(cleaned_label("fields", patterns))))
    flags = parsed.select(
        F.col("line").isNull().alias("_null"),
        four.alias("_four"),
        (four & ~shop_ok).alias("_bad_shop"),
        accepted.alias("_accepted"),
        n_tokens.alias("_tokens"),
    )
    return flags.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if("_null").alias("null_lines"),
        F.count_if("_four").alias("four_field_lines"),
        F.count_if("_bad_shop").alias("bad_shop_id"),
        F.count_if("_accepted").alias("shop_lines"),
        F.coalesce(F.sum("_tokens"), F.lit(0)).cast("bigint").alias("segment_tokens"),
    )


def category_line_counters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return line_counters(inputs.category_lines(spark, data_dir), decor, inputs.segmenter(spark, data_dir))


def han_chars(c):
    return F.size(F.regexp_extract_all(c, F.lit(HAN), 0))


def dictionary_coverage(tokens: DataFrame, dictionary_words: DataFrame) -> DataFrame:
    """How much of the segmented label text is made of dictionary words.

    Token occurrences are counted per distinct token first; only the distinct
    tokens meet the dictionary, in a join whose strategy Catalyst picks by size.
    """
    per_token = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("_n"))
    words = dictionary_words.select(F.col("word").alias("token"), F.lit(True).alias("_in_dict")).distinct()
    flagged = per_token.join(words, "token", "left").select(
        "_n",
        F.coalesce("_in_dict", F.lit(False)).alias("_in_dict"),
        han_chars(F.col("token")).alias("_han"),
        (F.char_length("token") == 1).alias("_one_char"),
    )
    n = F.col("_n")
    out = flagged.agg(
        F.sum(n).alias("tokens"),
        F.sum(F.when(F.col("_in_dict"), n).otherwise(0)).alias("dict_tokens"),
        F.sum(n * F.col("_han")).alias("han_chars"),
        F.sum(F.when(F.col("_in_dict"), n * F.col("_han")).otherwise(0)).alias("dict_han_chars"),
        F.sum(F.when(~F.col("_in_dict") & F.col("_one_char") & (F.col("_han") == 1), n).otherwise(0)).alias(
            "single_han_tokens"
        ),
    )
    cols = ["tokens", "dict_tokens", "han_chars", "dict_han_chars", "single_han_tokens"]
    return out.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols],
        F.when(F.col("han_chars") > 0, F.col("dict_han_chars") / F.col("han_chars")).alias("coverage"),
    )


def dictionary_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    toks = shop_tokens(inputs.category_lines(spark, data_dir), decor, inputs.segmenter(spark, data_dir))
    words = inputs.seg_dictionary(spark, data_dir).where(F.col("word") != "")
    return dictionary_coverage(toks, words)


def gap_candidates(seg_lines: DataFrame, dictionary_words: DataFrame) -> DataFrame:
    """Runs of two or more consecutive single-Han tokens that are not dictionary words.

    A run never leaves its line, so it is found inside the token list: every
    other token becomes a line feed, which no run can hold, and what stands
    between them is a run. The dictionary's one-character words are a literal.
    """
    single = dictionary_words.where(F.char_length("word") == 1).select("word").distinct().collect()
    known = F.lit("".join(r["word"] for r in single))
    gap = lambda t: (F.char_length(t) == 1) & (han_chars(t) == 1) & ~F.contains(known, t)
    marked = F.array_join(F.transform("tokens", lambda t: F.when(gap(t), t).otherwise("\n")), "")
    runs = seg_lines.select("shop_id", F.explode(F.split(marked, "\n+")).alias("candidate")).where(F.char_length("candidate") >= 2)
    per_shop = runs.groupBy("candidate", "shop_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_shop.groupBy("candidate").agg(
        F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("shops")
    )


def dictionary_gap_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    seg_lines = segmented_shop_lines(inputs.category_lines(spark, data_dir), decor, inputs.segmenter(spark, data_dir))
    words = inputs.seg_dictionary(spark, data_dir).where(F.col("word") != "")
    return gap_candidates(seg_lines, words)


def distinct_labels_estimate(lines: DataFrame, patterns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of each shop's distinct cleaned labels, with a relative standard error of at most ``rsd``.

    A sketch grows with its shop's labels, so many small shops take little
    memory, and tasks hold only a few sketches at a time. Labels go in by their
    hash, as a sketch leaves out empty texts.
    """
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    sketch = F.hll_sketch_agg(F.xxhash64("label"), size)
    return cleaned_shop_lines(lines, patterns).groupBy("shop_id").agg(F.hll_sketch_estimate(sketch).alias("labels_est"))


def approx_distinct_labels_per_shop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return distinct_labels_estimate(inputs.category_lines(spark, data_dir), decor)


def label_length_quantiles(lines: DataFrame, patterns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile and exact maximum of label length per shop.

    ``percentile_approx`` merges per-task quantile summaries, so a hot shop is
    not gathered into one task; every returned value is an observed length.
    """
    cleaned = cleaned_shop_lines(lines, patterns).select("shop_id", code_points("label").alias("_len"))
    q = F.percentile_approx("_len", [0.5, 0.9, 0.99], accuracy)
    return cleaned.groupBy("shop_id").agg(q.alias("_q"), F.max("_len").alias("max_len")).select(
        "shop_id",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
        F.col("max_len").cast("int"),
    )


def approx_label_length_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decor = inputs.skip_list(spark, data_dir, inputs.DECOR)
    return label_length_quantiles(inputs.category_lines(spark, data_dir), decor)


# DuckDB reference SQL, restating the rules above; the tests compare the jobs with it.
_SHOP_SQL = SEGMENT_PATTERN + "WITH RECURSIVE " + SHOP_LINES_CTES

SHOP_DOCUMENTS_SQL = _SHOP_SQL + """
, pieces AS (SELECT shop_id, array_to_string(tokens, ' ') AS piece FROM seg)
SELECT shop_id, coalesce(string_agg(piece, ' ' ORDER BY piece) FILTER (WHERE piece <> ''), '') AS document
FROM pieces GROUP BY shop_id
"""

SHOP_DOCUMENTS_UNSEGMENTED_SQL = _SHOP_SQL + """
SELECT shop_id, coalesce(string_agg(label, ' ' ORDER BY label) FILTER (WHERE label <> ''), '') AS document
FROM shop_lines GROUP BY shop_id
"""

SHOP_LINE_REJECTS_SQL = f"""
WITH fl AS (SELECT line_id, file_name, line_no, line, {CATEGORY_FIELDS} AS f FROM category_lines WHERE line IS NOT NULL)
SELECT line_id, file_name, line_no, 'bad_shop_id' AS reason, line FROM fl
WHERE len(f) = 4 AND NOT coalesce({STRICT_INT.format(x='f[3]')} AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL, false)
"""

SHOP_DOCUMENT_SHARDS_SQL = _SHOP_SQL + """
, shops AS (SELECT DISTINCT shop_id FROM shop_lines)
SELECT shop_id, ((shop_id & 2147483647) % 3)::INTEGER AS shard,
       row_number() OVER (PARTITION BY (shop_id & 2147483647) % 3 ORDER BY shop_id)::BIGINT AS position
FROM shops
"""

SHOP_LABEL_COUNTS_SQL = _SHOP_SQL + """
SELECT shop_id, label, count(*)::BIGINT AS cnt FROM shop_lines GROUP BY ALL
"""

TOP_LABELS_PER_SHOP_SQL = _SHOP_SQL + """
, c AS (SELECT shop_id, label, count(*)::BIGINT AS cnt FROM shop_lines GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY cnt DESC, label) AS rnk FROM c)
SELECT shop_id, rnk::INTEGER AS rank, label, cnt FROM r WHERE rnk <= 3
"""

SHOP_PROFILE_SQL = _SHOP_SQL + """
, dt AS (SELECT shop_id, count(DISTINCT tok)::BIGINT AS n FROM (SELECT shop_id, unnest(tokens) AS tok FROM seg) GROUP BY shop_id),
b AS (SELECT shop_id, count(*)::BIGINT AS lines, count(DISTINCT category)::BIGINT AS categories,
             count(DISTINCT label)::BIGINT AS labels, count(*) FILTER (WHERE parent = '0')::BIGINT AS root_lines,
             sum(len(tokens))::BIGINT AS tokens
      FROM seg GROUP BY shop_id)
SELECT b.*, coalesce(dt.n, 0)::BIGINT AS distinct_tokens FROM b LEFT JOIN dt USING (shop_id)
"""

TOKEN_SHOP_FREQUENCY_SQL = _SHOP_SQL + """
SELECT tok AS token, count(DISTINCT shop_id)::BIGINT AS shops, count(*)::BIGINT AS occurrences
FROM (SELECT shop_id, unnest(tokens) AS tok FROM seg) GROUP BY tok
"""

SHOP_TOKEN_WEIGHTS_SQL = _SHOP_SQL + """
, t AS (SELECT shop_id, unnest(tokens) AS token FROM seg),
c AS (SELECT shop_id, token, count(*) AS n FROM t GROUP BY ALL),
tot AS (SELECT shop_id, sum(n) AS total FROM c GROUP BY shop_id),
dfq AS (SELECT token, count(*) AS df FROM c GROUP BY token),
nn AS (SELECT count(*) AS n_shops FROM tot)
SELECT c.shop_id, c.token, c.n / tot.total AS tf, dfq.df::BIGINT AS df,
       (c.n / tot.total) * ln(nn.n_shops / dfq.df) AS weight
FROM c JOIN tot USING (shop_id) JOIN dfq USING (token) CROSS JOIN nn
"""

CATEGORY_LINE_COUNTERS_SQL = _SHOP_SQL + f"""
SELECT (SELECT count(*) FROM category_lines)::BIGINT AS lines_read,
       (SELECT count(*) FROM category_lines WHERE line IS NULL)::BIGINT AS null_lines,
       (SELECT count(*) FROM fl WHERE len(f) = 4)::BIGINT AS four_field_lines,
       (SELECT count(*) FROM fl WHERE len(f) = 4 AND NOT coalesce({STRICT_INT.format(x='f[3]')}
                                                     AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL, false))::BIGINT
         AS bad_shop_id,
       (SELECT count(*) FROM shop_lines)::BIGINT AS shop_lines,
       (SELECT coalesce(sum(len(tokens)), 0) FROM seg)::BIGINT AS segment_tokens
"""

DICTIONARY_COVERAGE_SQL = _SHOP_SQL + r"""
, t AS (SELECT unnest(tokens) AS token FROM seg),
d AS (SELECT DISTINCT word FROM seg_dictionary WHERE word <> ''),
m AS (SELECT token, token IN (SELECT word FROM d) AS in_dict,
             len(regexp_extract_all(token, '\p{Han}')) AS han FROM t)
SELECT count(*)::BIGINT AS tokens, count(*) FILTER (WHERE in_dict)::BIGINT AS dict_tokens,
       coalesce(sum(han), 0)::BIGINT AS han_chars,
       coalesce(sum(han) FILTER (WHERE in_dict), 0)::BIGINT AS dict_han_chars,
       count(*) FILTER (WHERE NOT in_dict AND length(token) = 1 AND han = 1)::BIGINT AS single_han_tokens,
       CASE WHEN sum(han) > 0 THEN coalesce(sum(han) FILTER (WHERE in_dict), 0) / sum(han) END AS coverage
FROM m
"""

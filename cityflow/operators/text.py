"""Text over a ``documents`` table: tokens, inverted index, search, n-grams
and naive Bayes language identification.

Tokens are the maximal runs of ASCII ``[a-z0-9]`` in the lower-cased text;
any other character separates tokens.  All of it is JVM-side Column work:
regular expressions, ``explode`` and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.operators.ordering import rank_within

TOKEN_PATTERN = "[a-z0-9]+"


def tokens(text: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-case word tokens of a text column, in order; NULL text is empty."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(pattern), 0)


def tokenize(docs: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """One row per document: its tokens and the canonical space-joined text."""
    return (docs.select("doc_id", tokens("text", pattern).alias("tokens"))
            .withColumn("canonical", F.array_join("tokens", " ")))


def build_index(docs: DataFrame, pattern: str = TOKEN_PATTERN, terms: list[str] | None = None) -> DataFrame:
    """Postings: term frequency per (term, document) and the document length.

    Texts are dealt by document before they are split, so postings, which take
    more room, are counted where they arise.  With ``terms``, only those words
    get postings.
    """
    toks = docs.select("doc_id", "text").repartition("doc_id").select("doc_id", tokens("text", pattern).alias("t"))
    kept = F.col("t") if terms is None else F.filter("t", lambda x: x.isin(terms))
    exploded = toks.select("doc_id", F.size("t").cast("long").alias("doc_len"),
                           F.explode(kept).alias("term"))
    return (exploded.groupBy("term", "doc_id", "doc_len")
            .agg(F.count(F.lit(1)).alias("tf"))
            .select("term", "doc_id", "tf", "doc_len"))


def search(index: DataFrame, queries: DataFrame, n: int = 10,
           pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Top ``n`` documents per query among those holding its rarest word.

    ``queries`` has (query_id, text).  The score is the sum of ``ln(1 + tf)``
    over the query words divided by ``ln(1 + doc_len)``; ties go to the
    larger doc_id.  The query-word table is tiny and broadcast; the index is
    only ever filtered by it, never shuffled whole.
    """
    words = (queries.select("query_id", F.posexplode(tokens("text", pattern)).alias("pos", "term"))
             .groupBy("query_id", "term").agg(F.min("pos").alias("pos")))
    hits = index.join(F.broadcast(words.select("term").distinct()), "term", "left_semi")
    doc_freq = hits.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs"))
    ranked_words = words.join(doc_freq, "term", "left").fillna(0, ["n_docs"])
    rarest = ranked_words.groupBy("query_id").agg(
        F.min(F.struct("n_docs", "pos", "term")).getField("term").alias("term"))
    candidates = hits.join(F.broadcast(rarest), "term").select("query_id", "doc_id", "doc_len")
    scored_terms = hits.join(F.broadcast(words), "term").select("query_id", "doc_id", "tf")
    scores = (candidates.join(scored_terms, ["query_id", "doc_id"])
              .groupBy("query_id", "doc_id", "doc_len")
              .agg(F.sum(F.log1p("tf")).alias("s"))
              .withColumn("score", F.col("s") / F.log1p("doc_len")))
    top = rank_within(scores, ["query_id"], F.col("score").desc(), F.col("doc_id").desc())
    return (top.where(F.col("rank") <= n)
            .select(F.col("query_id").cast("int"), F.col("rank").cast("int"), "doc_id", "score"))


def catalogue(docs: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Title (first line, trimmed) and word count of each document."""
    body = F.coalesce("text", F.lit(""))
    title = F.regexp_replace(F.substring_index(body, "\n", 1), r"^[ \t\r]+|[ \t\r]+\z", "")
    return docs.select("doc_id", title.alias("title"), F.size(tokens("text", pattern)).cast("long").alias("n_words"))


def match_all_terms(docs: DataFrame, words=("the", "and", "that")) -> DataFrame:
    """Documents containing every word as a case-insensitive substring."""
    low = F.lower(F.col("text"))
    cond = F.lit(True)
    for w in words:
        cond = cond & low.contains(w.lower())
    return docs.where(F.col("text").isNotNull() & cond).select("doc_id")


def _grams(toks: Column, n: int) -> Column:
    """The space-joined runs of ``n`` consecutive tokens of an array column.

    Built from ``n`` shifted slices zipped together, so each token is visited
    ``n`` times rather than once per position.
    """
    length = F.size(toks)
    count = F.greatest(length - n + 1, F.lit(0))
    shifted = [F.slice(toks, k + 1, count) for k in range(n)]
    if n == 1:
        return shifted[0]
    zipped = F.arrays_zip(*shifted)
    return F.transform(zipped, lambda z: F.concat_ws(" ", *[z[str(k)] for k in range(n)]))


def word_ngrams(docs: DataFrame, n: int = 2, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Counts, probabilities and next-word probabilities of word n-grams."""
    toks = docs.select(tokens("text", pattern).alias("toks"))
    grams = toks.select(F.explode(_grams(F.col("toks"), n)).alias("gram"))
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n_occ"))
    if n > 1:
        prefix = F.substring_index("gram", " ", n - 1)
    else:
        prefix = F.lit("")
    counts = counts.withColumn("prefix", prefix)
    per_prefix = counts.groupBy("prefix").agg(F.sum("n_occ").alias("n_prefix"))
    total = counts.agg(F.sum("n_occ")).scalar()
    return (counts.join(per_prefix, "prefix")
            .select("gram", "n_occ",
                    (F.col("n_occ") / total).alias("p"),
                    (F.col("n_occ") / F.col("n_prefix")).alias("p_next")))


def word_counts(docs: DataFrame, by: list[str] | None = None,
                pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Occurrences of each token, optionally per ``by`` group."""
    by = by or []
    return (docs.select(*by, F.explode(tokens("text", pattern)).alias("word"))
            .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n_word")))


def _char_grams(word: Column, n: int) -> Column:
    padded = F.concat(F.lit(" "), word) if n > 1 else word
    last = F.length(padded) - n
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(1), last + 1), lambda i: F.substring(padded, i, n))).otherwise(
        F.array().cast("array<string>"))


def char_gram_counts(words: DataFrame, n: int, by: list[str] | None = None) -> DataFrame:
    """Character n-gram occurrences from a (``by``..., word, n_word) table."""
    by = by or []
    grams = words.select(*by, "n_word", F.explode(_char_grams(F.col("word"), n)).alias("gram"))
    return grams.groupBy(*by, "gram").agg(F.sum("n_word").cast("long").alias("n_occ"))


def char_ngrams(docs: DataFrame, n: int = 2, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Character n-grams within words; each word gets one leading space
    (except for unigrams).  Words are counted first, so each distinct word
    is cut into n-grams once."""
    return char_gram_counts(word_counts(docs, pattern=pattern), n).select("gram", "n_occ")


def classify_language(train: DataFrame, docs: DataFrame, label: str = "lang", n: int = 2,
                      pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Naive Bayes over character n-grams with add-one counts and equal priors.

    ``P(g | L) = (count(g, L) + 1) / (total(L) + V + 1)`` with ``V`` the
    distinct training n-grams.  A document's score for L is
    ``sum(occ * ln(count + 1)) - N * ln(total(L) + V + 1)`` where N is its
    n-gram count, so only n-grams seen in L need a join.  The model has at
    most one row per (class, n-gram), and n-grams over the token alphabet
    number at most 37^n, so it is broadcast.  The classes are the distinct
    labels of the training rows: a short list taken to the driver.
    """
    model = char_gram_counts(word_counts(train, [label], pattern), n, [label])
    classes = [r[0] for r in model.select(label).distinct().orderBy(label).collect()]
    vocab = model.select("gram").distinct().agg(F.count(F.lit(1))).scalar()
    totals = (model.groupBy(label).agg(F.sum("n_occ").alias("T"))
              .select(label, F.log(F.col("T") + vocab + 1).alias("log_denom")))
    model = model.select(label, "gram", F.log1p("n_occ").alias("log_num"))

    doc_grams = char_gram_counts(word_counts(docs, ["doc_id"], pattern), n, ["doc_id"])
    seen = (doc_grams.join(F.broadcast(model), "gram")
            .groupBy("doc_id", label).agg(F.sum(F.col("n_occ") * F.col("log_num")).alias("num")))
    sizes = doc_grams.groupBy("doc_id").agg(F.sum("n_occ").alias("N"))
    every = docs.select("doc_id").join(sizes, "doc_id", "left").fillna(0, ["N"])
    every = every.withColumn(label, F.explode(F.array(*[F.lit(c) for c in classes])))
    scored = (every.join(seen, ["doc_id", label], "left")
              .join(F.broadcast(totals), label)
              .withColumn("score", F.coalesce("num", F.lit(0.0)) - F.col("N") * F.col("log_denom")))
    best = scored.groupBy("doc_id").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col(label).alias("c"))).alias("b"))
    return best.select("doc_id", F.col("b.c").alias("prediction"))


def query_table(spark: SparkSession, queries: list[tuple[int, str]]) -> DataFrame:
    return spark.createDataFrame(queries, "query_id int, text string")


# Reference SQL (DuckDB dialect) for the exactly stated text queries.
_TOKENS_SQL = "regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9]+')"

TOKENIZE_SQL = f"""
SELECT doc_id, {_TOKENS_SQL} AS tokens, array_to_string({_TOKENS_SQL}, ' ') AS canonical
FROM documents
"""

BUILD_INDEX_SQL = f"""
WITH t AS (SELECT doc_id, {_TOKENS_SQL} AS toks FROM documents)
SELECT term, doc_id, count(*) AS tf, any_value(len(toks)) AS doc_len
FROM (SELECT doc_id, toks, unnest(toks) AS term FROM t) GROUP BY term, doc_id
"""

CATALOGUE_SQL = f"""
SELECT doc_id, trim(split_part(coalesce(text, ''), chr(10), 1), ' ' || chr(9) || chr(13)) AS title,
       len({_TOKENS_SQL}) AS n_words FROM documents
"""

MATCH_ALL_TERMS_SQL = """
SELECT doc_id FROM documents
WHERE contains(lower(text), 'the') AND contains(lower(text), 'and') AND contains(lower(text), 'that')
"""

WORD_NGRAMS_SQL = f"""
WITH t AS (SELECT {_TOKENS_SQL} AS toks FROM documents),
g AS (SELECT toks[i] || ' ' || toks[i + 1] AS gram, toks[i] AS prefix
      FROM t, range(1, len(toks)) r(i)),
c AS (SELECT gram, any_value(prefix) AS prefix, count(*) AS n_occ FROM g GROUP BY gram)
SELECT gram, n_occ, n_occ / sum(n_occ) OVER () AS p,
       n_occ / sum(n_occ) OVER (PARTITION BY prefix) AS p_next
FROM c
"""

CHAR_NGRAMS_SQL = f"""
WITH w AS (SELECT ' ' || unnest({_TOKENS_SQL}) AS word FROM documents)
SELECT substr(word, i, 2) AS gram, count(*) AS n_occ
FROM w, range(1, length(word)) r(i) GROUP BY gram
"""

SEARCH_SQL = f"""
WITH t AS (SELECT doc_id, {_TOKENS_SQL} AS toks FROM documents),
idx AS (SELECT term, doc_id, count(*) AS tf, any_value(len(toks)) AS doc_len
        FROM (SELECT doc_id, toks, unnest(toks) AS term FROM t) GROUP BY term, doc_id),
q AS (SELECT * FROM (VALUES (1, 'the of'), (2, 'que la'), (3, 'der die it')) v(query_id, text)),
qw AS (SELECT query_id, term, min(pos) AS pos FROM (
         SELECT query_id, unnest(regexp_extract_all(lower(text), '[a-z0-9]+')) AS term,
                unnest(range(1, len(regexp_extract_all(lower(text), '[a-z0-9]+')) + 1)) AS pos
         FROM q) GROUP BY query_id, term),
df AS (SELECT qw.query_id, qw.term, qw.pos, count(idx.doc_id) AS n_docs
       FROM qw LEFT JOIN idx USING (term) GROUP BY qw.query_id, qw.term, qw.pos),
rare AS (SELECT query_id, arg_min(term, n_docs * 1000 + pos) AS term FROM df GROUP BY query_id),
cand AS (SELECT rare.query_id, idx.doc_id, idx.doc_len FROM rare JOIN idx USING (term)),
sc AS (SELECT cand.query_id, cand.doc_id, sum(ln(1 + idx.tf)) / ln(1 + cand.doc_len) AS score
       FROM cand JOIN qw ON qw.query_id = cand.query_id
       JOIN idx ON idx.term = qw.term AND idx.doc_id = cand.doc_id
       GROUP BY cand.query_id, cand.doc_id, cand.doc_len),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id DESC) AS rank FROM sc)
SELECT CAST(query_id AS INTEGER) AS query_id, CAST(rank AS INTEGER) AS rank, doc_id, score
FROM r WHERE rank <= 10
"""

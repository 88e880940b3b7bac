"""Sentence sentiment: splitting, lexicon scoring and the analyzed record."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.geo import geo_point
from tidings.functions.text import col_of, let, sentences, strip_periods, trim_space, words
from tidings.operators.scorers import SentenceScorer
from tidings.session import materialize

# The five sentiment classes, for clamped scores -2 .. 2.
CLASSES = ["Very negative", "Negative", "Neutral", "Positive", "Very positive"]

# Lexicons up to this many words are embedded as hash sets in the scoring
# expression; larger ones, which would take long to plan, are joined as a table.
MAX_EMBEDDED = 2_000
# A lexicon table up to this many words is broadcast to the join.
BROADCAST_WORDS = 2_000_000


def normalize_lexicon(lexicon: DataFrame) -> DataFrame:
    """Words trimmed and lower-cased; empty words and null weights ignored;
    a word with several weights keeps the largest."""
    word = F.lower(trim_space("word"))
    return (lexicon.select(word.alias("word"), F.col("weight").cast("int").alias("weight"))
            .where((F.col("word") != "") & F.col("weight").isNotNull())
            .groupBy("word").agg(F.max("weight").alias("weight")))


@dataclass(frozen=True)
class Lexicon:
    """Word weights.

    A small lexicon is grouped by weight for hash-set lookups inside the
    expressions (no join, no shuffle).  A large one is kept as a table of
    (word, weight) and joined to the exploded words of each record.
    """

    by_weight: tuple[tuple[int, tuple[str, ...]], ...] = ()
    table: DataFrame | None = None

    @classmethod
    def from_table(cls, lexicon: DataFrame, max_embedded: int = MAX_EMBEDDED) -> "Lexicon":
        norm = normalize_lexicon(lexicon)
        rows = norm.limit(max_embedded + 1).collect()
        if len(rows) > max_embedded:
            return cls(table=materialize(norm, "lexicon"))
        groups: dict[int, list[str]] = {}
        for r in rows:
            groups.setdefault(int(r["weight"]), []).append(r["word"])
        return cls(tuple((w, tuple(sorted(ws))) for w, ws in sorted(groups.items()) if w != 0))

    @classmethod
    def from_dict(cls, weights: dict[str, int]) -> "Lexicon":
        groups: dict[int, list[str]] = {}
        for word, w in weights.items():
            groups.setdefault(int(w), []).append(word.strip().lower())
        return cls(tuple((w, tuple(sorted(ws))) for w, ws in sorted(groups.items()) if w != 0))

    @property
    def embedded(self) -> bool:
        return self.table is None

    def word_weight(self, word: Column) -> Column:
        """Weight of one word, 0 when unknown (embedded lexicons only)."""
        expr = F.lit(0)
        for weight, ws in self.by_weight:
            expr = F.when(word.isin(list(ws)), F.lit(weight)).otherwise(expr)
        return expr

    def score(self, word_array: Column) -> Column:
        """Sum of weights over an array of words, repeats counting each time
        (embedded lexicons only)."""
        self._require_embedded()
        return F.aggregate(word_array, F.lit(0), lambda acc, w: acc + self.word_weight(w))

    def with_score(self, df: DataFrame, word_array: Column, out: str,
                   key: list[str]) -> DataFrame:
        """Add ``out``: the score of ``word_array`` (null when it is null).

        ``key`` identifies a row of ``df``; it is used only by large lexicons,
        whose weights are joined to the exploded words and summed per key.
        """
        if self.embedded:
            return df.withColumn(out, let(word_array, lambda ws: F.when(
                ws.isNotNull(), self.score(ws))))
        if df.isStreaming:
            raise ValueError("a lexicon too large to embed is joined per micro-batch: "
                             "score inside foreachBatch")
        keyed = df.withColumn("_words", word_array)
        exploded = keyed.select(*key, F.explode("_words").alias("word"))
        table = self.table
        if table.count() <= BROADCAST_WORDS:
            table = F.broadcast(table)
        sums = (exploded.join(table, "word").groupBy(*key)
                .agg(F.sum("weight").cast("int").alias("_sum")))
        return (keyed.join(sums, key, "left")
                .withColumn(out, F.when(F.col("_words").isNotNull(),
                                        F.coalesce(F.col("_sum"), F.lit(0))))
                .drop("_words", "_sum"))

    def _require_embedded(self) -> None:
        if not self.embedded:
            raise ValueError("this lexicon is scored with with_score(), by a join")


def sentiment_class(score) -> Column:
    """Class name of a score clamped to -2 .. 2; null for a null score."""
    s = col_of(score)
    clamped = F.when(s < -2, -2).when(s > 2, 2).otherwise(s)
    names = F.array(*[F.lit(c) for c in CLASSES])
    return F.when(s.isNotNull(), F.element_at(names, clamped + 3))


def clamp_score(score) -> Column:
    s = col_of(score)
    return F.when(s < -2, -2).when(s > 2, 2).otherwise(s)


def sentence_table(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per sentence of each post after periods are removed:
    id, sentence_no (1-based), sentence, words."""
    exploded = posts.select(
        "id", F.posexplode(sentences(strip_periods(F.col(text_col)))).alias("pos", "sentence"))
    return exploded.select(
        "id", (F.col("pos") + 1).cast("int").alias("sentence_no"), "sentence",
        words(F.col("sentence")).alias("words"))


def last_sentence_score(text, lexicon: Lexicon) -> Column:
    """Unclamped score of the last sentence of the text, or null without one.

    The text is expected without periods.  Only the last sentence is scored.
    Embedded lexicons only; ``analyze`` handles both kinds.
    """
    last = F.try_element_at(sentences(col_of(text)), F.lit(-1))
    return let(last, lambda s: F.when(s.isNotNull(), lexicon.score(words(s))))


def analyze(records: DataFrame, lexicon: Lexicon | SentenceScorer, text_col: str,
            incoming_sentiment: str | None = None, key: list[str] | None = None) -> DataFrame:
    """Strip periods into ``tweet`` and add ``score`` and ``sentiment`` of the
    last sentence, plus the ``location`` geo point.  With an embedded lexicon
    there is no shuffle; ``key`` (unique per record) serves large lexicons.

    With a ``SentenceScorer`` the last sentence gets that model's class, and the
    score of the class if it is one of ``CLASSES``, else null."""
    out = records.withColumn("tweet", strip_periods(F.col(text_col)))
    if isinstance(lexicon, SentenceScorer):
        last = F.try_element_at(sentences(F.col("tweet")), F.lit(-1))
        scored = out.withColumn("_class", lexicon.classes(last))
        place = F.array_position(F.lit(CLASSES), F.col("_class"))
        cls = F.col("_class")
        return (scored.withColumn("sentiment", F.coalesce(cls, F.col(incoming_sentiment)) if incoming_sentiment
                                  else cls)
                .withColumn("score", F.when(place > 0, place - 3).cast("int"))
                .withColumn("location", geo_point(F.col("lat"), F.col("lon"))).drop("_class"))
    if lexicon.embedded:
        out = out.withColumn("_raw_score", last_sentence_score(F.col("tweet"), lexicon))
    else:
        last = F.try_element_at(sentences(F.col("tweet")), F.lit(-1))
        out = lexicon.with_score(out, F.when(last.isNotNull(), words(last)), "_raw_score",
                                 key or ["id"])
    cls = sentiment_class(F.col("_raw_score"))
    if incoming_sentiment:
        cls = F.coalesce(cls, F.col(incoming_sentiment))
    return (out.withColumn("sentiment", cls)
            .withColumn("score", clamp_score(F.col("_raw_score")).cast("int"))
            .withColumn("location", geo_point(F.col("lat"), F.col("lon")))
            .drop("_raw_score"))

"""Post selection: notices, copies, tracking and keyword tags."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import col_of, let, words


def drop_notices(posts: DataFrame) -> DataFrame:
    """Keep real posts: rows with an id and a text (deletion and limit notices go)."""
    return posts.where(F.col("id").isNotNull() & F.col("text").isNotNull())


def distinct_posts(posts: DataFrame, columns: list[str | Column] | None = None) -> DataFrame:
    """One row per id among valid posts; redelivered copies collapse.

    When copies differ, the smallest by ``created_at``, digest of ``text``,
    ``lang`` and ``user`` (nulls first) stands for the id, so reruns and
    replays keep the same copy.  The minimum is a combining aggregate: a
    heavily repeated id is reduced in each task before the shuffle.

    The result has the id and ``columns``: names, or named expressions over a
    post, which are computed before the shuffle.  A report that asks for a
    text's length or hashtags thus never moves the text.
    """
    valid = drop_notices(posts)
    wanted = [F.col(c) if isinstance(c, str) else c
              for c in (valid.columns if columns is None else columns) if not isinstance(c, str) or c != "id"]
    digest = F.md5(F.col("text").cast("binary"))
    best = valid.groupBy("id").agg(F.min(F.struct(
        F.struct("created_at", digest.alias("digest"), "lang", "user").alias("order"),
        F.struct(*wanted).alias("post"))).alias("copy"))
    return best.select("id", "copy.post.*")


@dataclass(frozen=True)
class TrackTerms:
    """The tracked keyword list, in configured order (``pos`` ascending)."""

    terms: tuple[tuple[int, str], ...]

    @classmethod
    def from_table(cls, table: DataFrame) -> "TrackTerms":
        rows = table.select("pos", "term").where(
            F.col("pos").isNotNull() & F.col("term").isNotNull()).collect()
        return cls(tuple(sorted((int(r["pos"]), r["term"]) for r in rows)))

    @classmethod
    def from_list(cls, csv: str) -> "TrackTerms":
        """Terms split on ',' exactly as configured, untrimmed."""
        return cls(tuple((i + 1, t) for i, t in enumerate(csv.split(","))))

    def word_sets(self) -> list[list[str]]:
        """Each term trimmed, lower-cased and split on white space; empty terms drop."""
        out = []
        for _, term in self.terms:
            parts = term.strip().lower().split()
            if parts:
                out.append(parts)
        return out


def tracked(text, terms: TrackTerms) -> Column:
    """True when, for some term, every word of the term is a word of the text."""
    sets = terms.word_sets()
    singles = sorted({ws[0] for ws in sets if len(ws) == 1})
    multis = [ws for ws in sets if len(ws) > 1]
    if not sets:
        return F.lit(False)

    def matches(post_words: Column) -> Column:
        cond = F.lit(False)
        if singles:
            # Hash-set membership per word (a long IN list becomes INSET).
            cond = cond | F.exists(post_words, lambda w: w.isin(singles))
        if multis:
            cond = cond | F.exists(F.array(*map(F.lit, multis)), lambda ws: F.forall(
                ws, lambda w: F.array_contains(post_words, w)))
        return cond

    return F.coalesce(let(words(text), matches), F.lit(False))


def track_filter(posts: DataFrame, terms: TrackTerms, text_col: str = "text") -> DataFrame:
    """Keep posts that mention any tracked term as whole words, in any case."""
    return posts.where(tracked(F.col(text_col), terms))


def keyword_tag(text, terms: TrackTerms) -> Column:
    """The verbatim term with the largest position whose lower-cased form is a
    substring of the lower-cased text; null when none is."""
    low = F.lower(col_of(text))
    if not terms.terms:
        return F.lit(None).cast("string")
    listed = F.lit([term for _, term in sorted(terms.terms)])
    return F.try_element_at(F.filter(listed, lambda term: low.contains(F.lower(term))), F.lit(-1))


def mentioned_positions(text, terms: TrackTerms) -> Column:
    """Positions of all terms mentioned in the text (substring rule of the tag)."""
    low = F.lower(col_of(text))
    hits = [F.when(low.contains(F.lower(F.lit(term))), F.lit(pos)) for pos, term in terms.terms]
    if not hits:
        return F.array().cast("array<int>")
    return F.filter(F.array(*hits), lambda p: p.isNotNull())

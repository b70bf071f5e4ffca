"""Language identification for web pages by Bayesian fusion of four signals.

- The text gives a likelihood under each language's character n-gram model.
- The language declared in the markup is weighted by the reliability of the host's declarations.
- A country-code top-level domain (the suffix) favours that country's language.
- The host's other pages give a prior, smoothed towards its domain, suffix and the whole crawl.

Priors are sums of text-only posteriors, so they need no labels. Each level excludes the child
being scored to avoid double counting. Pages are never truncated. Null or empty signals are
neutral, and a page with no signals gets the crawl-wide prior. Ties are broken alphabetically.
Every input row gets a result, including duplicates and rows with a null id.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    make_valid_utf8,
    nullif,
    nullifzero,
    sign,
    substring_index,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from tillhouse.llm.arrays import (
    EncodedWords,
    character_ngrams,
    reduce_lists,
    slice_batches,
    to_lists,
)
from tillhouse.llm.frames import named, salted_join, sanitise_text
from tillhouse.llm.tasks import Batches, map_batches, map_column
from tillhouse.llm.web import declared_language, extract_host, extract_visible_text
from tillhouse.storage import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Country-code top-level domains, grouped by the majority language of their pages.
COUNTRY_SUFFIXES = {
    "de": ("at", "ch", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc", "sn"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_NGRAM_SIZES = range(2, 5)
_BUCKETS = 1 << 16
_NON_LETTERS = string.punctuation + string.digits
_COUNTRY_ODDS = 8.0
# Smoothing strength: the parent level's prior is a pseudo-count of this many pages.
_PARENT_PRIOR_WEIGHT = 5.0
_INITIAL_RELIABILITY = 0.8


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model with per-language log probabilities of hashed character n-grams."""

    languages: list[str]
    log_probabilities: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, lang_col: str = "lang", text_col: str = "text"
    ) -> TextModel:
        """Fit on all labelled documents. If there are none, the model predicts `UNDETERMINED`."""
        labelled = docs.select(
            named(lang_col).alias("lang"), sanitise_text(text_col)
        ).dropna()
        labels = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        if len(labels) > MAX_LANGUAGES:
            raise ValueError(f"more than {MAX_LANGUAGES} languages")
        languages = sorted(row["lang"] for row in labels) or [UNDETERMINED]

        def count_ngrams(batches: Batches) -> Batches:
            counts = np.zeros((len(languages), _BUCKETS))
            for batch in slice_batches(batches):
                for language in batch["lang"].unique():
                    words = _normalise_words(
                        batch["text"].filter(pc.equal(batch["lang"], language))
                    )
                    lang_idx = languages.index(language.as_py())
                    word_counts = np.bincount(words.codes)
                    for word, bucket in character_ngrams(
                        words.vocabulary, _NGRAM_SIZES, _BUCKETS
                    ):
                        counts[lang_idx] += np.bincount(
                            bucket, word_counts[word], _BUCKETS
                        )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

        totals = (
            map_batches(labelled, count_ngrams, "cell long, n double")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        counts = np.zeros((len(languages), _BUCKETS))
        counts.flat[totals["cell"].to_numpy()] = totals["sum(n)"].to_numpy()
        # Smooth every language with the same probability floor, so unseen n-grams favour none.
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        return cls(
            languages, np.log(0.99 * frequencies + 0.01 / _BUCKETS).astype(np.float32)
        )

    def evidence(self, texts: pa.Array) -> dict:
        """Return word counts and log likelihoods, the latter tempered for overlapping n-grams."""
        words = _normalise_words(texts)
        word_scores = np.zeros((len(self.languages), len(words.vocabulary)))
        for word, bucket in character_ngrams(words.vocabulary, _NGRAM_SIZES, _BUCKETS):
            for scores, log_probs in zip(word_scores, self.log_probabilities):
                scores += np.bincount(word, log_probs[bucket], len(scores))
        has_letters = pc.binary_length(words.vocabulary).to_numpy() > 0
        word_scores *= has_letters
        text_scores = [
            reduce_lists(np.add, scores[words.codes], words.offsets)
            for scores in word_scores
        ]
        flat_scores = np.column_stack(text_scores).reshape(-1) / sum(_NGRAM_SIZES)
        return {
            "n_words": reduce_lists(
                np.add, has_letters[words.codes].astype(np.int64), words.offsets
            ),
            "likelihoods": to_lists(
                flat_scores, len(self.languages) * np.arange(len(texts) + 1)
            ),
        }


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return `page_id, host, language, confidence`, plus the text, declared and prior languages."""
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)
    languages = lit(model.languages)
    parsed = pages.select(
        named(id_col).alias("page_id"),
        extract_host(named(url_col)).alias("host"),
        nullif(declared_language(named(html_col)), lit("")).alias("declared"),
        make_valid_utf8(extract_visible_text(named(html_col))).alias("text"),
    )
    output_schema = "n_words long, likelihoods array<double>"
    scored = map_column(
        parsed,
        "text",
        lambda texts: broadcast_model.value.evidence(texts),
        output_schema,
    )
    declared_position = nullifzero(array_position(languages, col("declared"))).cast(
        "int"
    )
    evidence = _with_softmax(scored, col("likelihoods"), "by_text")
    evidence = checkpoint(evidence.withColumn("claim", declared_position))

    # Soft votes per page: the text-only posterior, then P(declaration correct) and P(incorrect).
    p_correct = try_element_at("by_text", "claim")
    votes = concat("by_text", array(zeroifnull(p_correct), zeroifnull(1 - p_correct)))
    page_votes = evidence.withColumn(
        "own", transform(votes, lambda v: v * sign("n_words"))
    )
    host_priors = checkpoint(_compute_host_priors(page_votes, model.languages))
    num_langs = len(model.languages)
    with_priors = salted_join(page_votes, host_priors, ["host"], sizes=host_priors)
    with_priors = _update_prior(with_priors, num_langs).withColumn(
        "trust", col("prior")[num_langs]
    )

    def log_posterior(log_likelihood: Column, lang_idx: Column) -> Column:
        reliability = least(greatest("trust", lit(1 / num_langs)), lit(0.999))
        p_declared = when(col("claim") == lang_idx + 1, reliability)
        p_declared = p_declared.when(
            col("claim").isNotNull(), (1 - reliability) / max(num_langs - 1, 1)
        )
        return log_likelihood + log(p_declared.otherwise(1.0) * get("prior", lang_idx))

    def argmax_language(probs: Column) -> Column:
        return element_at(
            languages, array_position(probs, array_max(probs)).cast("int")
        )

    return _with_softmax(
        with_priors, transform("likelihoods", log_posterior), "posterior"
    ).select(
        "page_id",
        "host",
        argmax_language(col("posterior")).alias("language"),
        array_max("posterior").alias("confidence"),
        when(col("n_words") > 0, argmax_language(col("by_text"))).alias(
            "text_language"
        ),
        col("declared").alias("declared_language"),
        argmax_language(F.slice("prior", 1, num_langs)).alias("prior_language"),
    )


def _compute_host_priors(page_votes: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Return `host, count, votes, prior`, estimating each prior from the rest of the crawl."""
    num_langs = len(languages)
    vote_sums = array(
        *(zeroifnull(F.sum(col("own")[i])) for i in range(num_langs + 2))
    ).alias("own")
    hostname_expr = r"regexp_replace(host, '^.*@|\\.?(:\\d*)?$', '')"
    hosts = checkpoint(
        page_votes.groupBy("host")
        .agg(vote_sums, expr("count(*) AS count"))
        .selectExpr("*", f"substring_index({hostname_expr}, '.', -2) AS domain")
    )
    domains = hosts.groupBy("domain").agg(vote_sums)
    domains = domains.withColumn("suffix", substring_index("domain", ".", -1))
    suffixes = domains.groupBy("suffix").agg(vote_sums)

    initial_prior = [1 / num_langs] * num_langs + [
        _INITIAL_RELIABILITY,
        1 - _INITIAL_RELIABILITY,
    ]
    crawl_cols = {
        "votes": lit(hosts.agg(vote_sums).first()[0]),
        "prior": lit(initial_prior),
    }
    suffix_matches = (
        col("suffix").isin(*COUNTRY_SUFFIXES.get(code, ())) for code in languages
    )
    odds = array(*(when(is_match, _COUNTRY_ODDS) for is_match in suffix_matches))
    boosted_prior = zip_with(
        "prior", odds, lambda prob, factor: prob * coalesce(factor, lit(1))
    )
    level = _update_prior(suffixes.withColumns(crawl_cols), num_langs)
    level = _normalise_prior(level.withColumn("prior", boosted_prior), num_langs)
    for join_key, children in (("suffix", domains), ("domain", hosts)):
        parents = level.selectExpr(join_key, "own AS votes", "prior")
        level = _update_prior(salted_join(children, parents, [join_key]), num_langs)
    return level.selectExpr("host", "count", "own AS votes", "prior")


def _update_prior(df: DataFrame, num_langs: int) -> DataFrame:
    """Update the parent's `prior` with its `votes`, excluding the row's `own` (leave-one-out)."""
    other_votes = zip_with(
        "votes", "own", lambda votes, own: greatest(votes - own, lit(0.0))
    )
    updated = zip_with(
        other_votes, "prior", lambda votes, prob: votes + _PARENT_PRIOR_WEIGHT * prob
    )
    return _normalise_prior(df.withColumn("prior", updated).drop("votes"), num_langs)


def _normalise_prior(df: DataFrame, num_langs: int) -> DataFrame:
    """Normalise `prior` so its language entries sum to 1, as do its two reliability entries."""
    sum_exprs = (
        f"aggregate(slice(prior, {start}, {length}), 0D, (a, b) -> a + b)"
        for start, length in ((1, num_langs), (num_langs + 1, 2))
    )
    probs = expr(
        f"transform(prior, (weight, n) -> weight / sums[int(n >= {num_langs})])"
    )
    with_sums = df.withColumn("sums", array(*map(expr, sum_exprs)))
    return with_sums.withColumn("prior", probs).drop("sums")


def _with_softmax(df: DataFrame, logits: Column, output_col: str) -> DataFrame:
    """Add the softmax of the `logits` array as `output_col`."""
    return (
        df.withColumn(output_col, logits)
        .withColumn("scale", array_max(output_col))
        .withColumn(output_col, transform(output_col, lambda x: exp(x - col("scale"))))
        .withColumn("scale", aggregate(output_col, lit(0.0), lambda acc, x: acc + x))
        .withColumn(output_col, transform(output_col, lambda x: x / col("scale")))
        .drop("scale")
    )


def _normalise_words(texts: pa.Array) -> EncodedWords:
    words = EncodedWords.of(texts)
    return words.respelled(pc.ascii_trim(pc.utf8_lower(words.vocabulary), _NON_LETTERS))

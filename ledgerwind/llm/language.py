"""Language identification by Bayesian fusion of four signals: text, declared language, host and TLD.

    posterior(language) ~ P(text | language) * P(declared language | language) * P(language | host, TLD)

The text is scored with naive Bayes on character trigrams. The prior is estimated from the input: each row casts
a soft vote (its text-only class probabilities), and the votes are aggregated by host, domain and top-level domain
(TLD). Each level is smoothed towards its parent, and country-code TLD priors favour that country's languages.
Each level excludes the votes of the child it provides a prior for, so no row counts as evidence for itself.
"""

import functools
import math
import sys
import unicodedata
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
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
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from ledgerwind.functions.columns import array_literal, named
from ledgerwind.llm.batches import (
    Batches,
    to_utf8_bytes,
    map_batches,
    map_texts,
    iter_slices,
)
from ledgerwind.llm.texts import decode_code_points, list_array, sum_segments
from ledgerwind.operators.cleaning import compute_once
from ledgerwind.operators.joins import size_aware_join
from ledgerwind.workspace import stored

UNDETERMINED = "und"
MAX_LANGUAGES = 200

# Country-code TLDs and the main languages of their sites.
TLD_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "be": "nl fr",
    "br": "pt",
    "ca": "en fr",
    "ch": "de fr it",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "id": "id",
    "ie": "en",
    "il": "he",
    "ir": "fa",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pe": "es",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "th": "th",
    "tr": "tr",
    "tw": "zh",
    "ua": "uk ru",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_TRIGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SMOOTHING_WEIGHT = 0.01
# Each character appears in three trigrams, which naive Bayes would count as independent observations.
_TRIGRAM_OVERLAP = 3

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?/*(?:[^/?#@]*@)?([^/?#:\s]{1,253}?)\.?(?:[/?#:\s]|$)"
_DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.0-9][^.]*))$"
_TLD_PATTERN = r"\.([^.0-9][^.]*)$"


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios per language and trigram bucket, relative to uniformly random text."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @property
    def classes(self) -> tuple[str, ...]:
        """The class labels: ``und`` (undetermined) followed by each known language."""
        return (UNDETERMINED, *self.languages)

    def log_likelihoods(self, texts: Sequence[bytes]) -> pa.Array:
        """Return the per-class log-likelihoods of each text, or an empty list for a text with no letters."""
        buckets, offsets = _hash_trigrams(texts)
        class_scores = [
            np.zeros(len(texts)),
            *(sum_segments(ratios[buckets], offsets) for ratios in self.log_ratios),
        ]
        has_letters = np.diff(offsets) > 0
        list_offsets = np.cumsum(np.append(0, has_letters)) * len(class_scores)
        return list_array(
            np.column_stack(class_scores)[has_letters].ravel() / _TRIGRAM_OVERLAP,
            list_offsets,
        )


@dataclass(frozen=True)
class FusionSettings:
    """Settings that control the weight of each signal.

    ``declared_accuracy`` is the fraction of rows whose markup declares the correct language other than by chance.
    ``suffix_accuracy`` is the fraction of sites under a country-code TLD that use that country's languages.
    ``smoothing`` is the pseudo-count, in votes, given to the parent level's prior.
    """

    declared_accuracy: float = 0.9
    suffix_accuracy: float = 0.7
    smoothing: float = 5.0


def train_language_model(
    examples: DataFrame, text: str = "text", label: str = "lang"
) -> LanguageModel:
    """Train a trigram model on all labelled texts. Tasks pre-aggregate counts, so the collected size is bounded.

    Labels are reduced to their primary subtag, so ``en-GB`` becomes ``en``. Rows with no label or no letters are
    ignored, and duplicate rows count each time. Empty input produces a model with no languages.
    """
    labelled_df = examples.select(
        _primary_language_subtag(named(label)).alias("language"),
        named(text).cast("string").alias("text"),
    )
    labelled_df = labelled_df.filter(~col("language").isin("", UNDETERMINED))
    languages = sorted(
        row.language
        for row in labelled_df.select("language").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label} names more than {MAX_LANGUAGES} languages"
        )

    def count_trigrams(batches: Batches) -> Batches:
        totals = np.zeros(len(languages) * _NUM_BUCKETS, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                buckets, offsets = _hash_trigrams(
                    to_utf8_bytes(batch["text"][row_slice])
                )
                np.add.at(
                    totals,
                    np.repeat(
                        batch["number"][row_slice].to_numpy() * _NUM_BUCKETS,
                        np.diff(offsets),
                    )
                    + buckets,
                    1,
                )
        yield pa.record_batch(
            {"slot": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    language_index = (
        array_position(array_literal(languages, "string"), col("language")) - 1
    )
    partial_counts_df = map_batches(
        labelled_df.select(language_index.alias("number"), "text"),
        count_trigrams,
        "slot bigint, total bigint",
    )
    flat_indices, totals = (
        partial_counts_df.groupBy("slot").sum("total").toArrow().columns
    )
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()

    observed_indices = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[observed_indices] / counts[observed_indices].sum(
        axis=1, keepdims=True
    )
    log_ratios = np.log(
        (1 - _SMOOTHING_WEIGHT) * _NUM_BUCKETS * frequencies + _SMOOTHING_WEIGHT
    )
    return LanguageModel(tuple(languages[i] for i in observed_indices), log_ratios)


def identify_language(
    rows: DataFrame,
    model: LanguageModel,
    text: str = "text",
    address: str | None = None,
    declared: str | None = None,
    keep: Sequence[str] | None = None,
    settings: FusionSettings = FusionSettings(),
) -> DataFrame:
    """Return the ``keep`` columns (default: all) with each row's most likely ``language`` and its ``confidence``.

    ``address`` is a column of URLs, hosts or other source names, and ``declared`` is a column of language tags from
    markup. Null or unknown values in either are ignored. Text that matches no known language is labelled ``und``;
    null text or text with no letters is ``und`` with confidence 0. Ties are broken by ``model.classes`` order.
    Duplicate rows are preserved, existing output columns are overwritten, and empty input gives empty output.

    The ``keep`` columns are materialised once, so exclude the text column unless it is needed.
    """
    host = (
        regexp_extract(lower(named(address).cast("string")), _HOST_PATTERN, 1)
        if address
        else lit("")
    )
    evidence_df = rows.select(
        struct(*map(named, keep or rows.columns)).alias("row"),
        coalesce(host, lit("")).alias("host"),
        (_primary_language_subtag(named(declared)) if declared else lit("")).alias(
            "declared"
        ),
        map_texts(model.log_likelihoods, named(text), "array<double>").alias(
            "text_evidence"
        ),
    )
    evidence_df = stored(evidence_df, "language-evidence").transform(
        _softmax, "text_evidence", "vote"
    )
    with_priors_df = size_aware_join(
        evidence_df, _compute_host_priors(evidence_df, model, settings), ["host"]
    )

    host_votes = when(col("host") != "", col("host_votes")).otherwise(col("vote"))
    prior = _dirichlet_smooth(host_votes, col("vote"), col("domain_prior"), settings)
    declared_odds = 1 + len(model.classes) * settings.declared_accuracy / (
        1 - settings.declared_accuracy
    )
    classes = array_literal(model.classes, "string")
    declared_log_odds = transform(
        classes,
        lambda name: when(name == col("declared"), math.log(declared_odds)).otherwise(
            0.0
        ),
    )
    logits = _add_vectors(
        _add_vectors(col("text_evidence"), declared_log_odds),
        transform(prior, lambda prob: log(prob)),
    )
    scored_df = with_priors_df.withColumn("fused", logits).transform(
        _softmax, "fused", "posterior"
    )

    has_letters = size("text_evidence") > 0
    max_posterior = array_max("posterior")
    language = when(
        has_letters, get(classes, array_position("posterior", max_posterior) - 1)
    ).otherwise(UNDETERMINED)
    prediction_cols = {
        "language": language,
        "confidence": when(has_letters, max_posterior).otherwise(0.0),
    }
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in keep or rows.columns
        if name.lower() not in prediction_cols
    ]
    return scored_df.select(
        *passthrough_cols,
        *(value.alias(name) for name, value in prediction_cols.items()),
    )


def filter_by_language(
    rows: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_confidence: float = 0.5,
    text: str = "text",
    address: str | None = None,
    declared: str | None = None,
) -> DataFrame:
    """Keep rows that :func:`identify_language` confidently assigns to ``languages`` (default: any known language).

    Only row digests are materialised and rejected rows are removed by anti join, so ``rows`` is read more than once.
    """
    input_cols = {
        param: name
        for param, name in {
            "text": text,
            "address": address,
            "declared": declared,
        }.items()
        if name
    }
    column_hashes = [
        coalesce(sha2(named(name).cast("string"), 256), lit("-"))
        for name in input_cols.values()
    ]
    digest = unhex(sha2(concat(*column_hashes), 256)).alias("digest")
    evidence_df = rows.select(
        digest, *(named(name).alias(param) for param, name in input_cols.items())
    )
    predictions_df = identify_language(
        evidence_df, model, keep=["digest"], **{param: param for param in input_cols}
    )

    is_target_language = col("language").isin(
        *(model.languages if languages is None else languages)
    )
    rejected_df = (
        predictions_df.filter(
            ~is_target_language | (col("confidence") < min_confidence)
        )
        .select("digest")
        .distinct()
    )
    keyed_df = rows.select(digest, struct("*").alias("row"))
    return size_aware_join(
        keyed_df, stored(rejected_df, "rejected"), ["digest"], "left_anti"
    ).select("row.*")


def _compute_host_priors(
    evidence_df: DataFrame, model: LanguageModel, settings: FusionSettings
) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and a ``domain_prior`` estimated from the other hosts."""

    def sum_votes(votes_col: str, output_col: str) -> Column:
        return array(
            *[F.sum(get(votes_col, i)) for i in range(len(model.classes))]
        ).alias(output_col)

    hosts_df = (
        evidence_df.filter(size("text_evidence") > 0)
        .groupBy("host")
        .agg(sum_votes("vote", "host_votes"))
    )
    level_cols = {
        "domain": coalesce(
            nullif(regexp_extract("host", _DOMAIN_PATTERN, 1), lit("")), "host"
        ),
        "suffix": regexp_extract("host", _TLD_PATTERN, 1),
    }
    hosts_df = joined_df = stored(hosts_df.withColumns(level_cols), "hosts")
    for level in level_cols:
        level_votes_df = stored(
            hosts_df.groupBy(level).agg(sum_votes("host_votes", f"{level}_votes")),
            "votes",
        )
        joined_df = size_aware_join(joined_df, level_votes_df, [level])

    corpus_votes = np.array(
        [
            (votes or 0.0) + 1
            for votes in hosts_df.agg(sum_votes("host_votes", "votes")).first().votes
        ]
    )
    tld_base_priors = {
        tld: _compute_tld_prior(corpus_votes, model, languages, settings)
        for tld, languages in TLD_LANGUAGES.items()
    }
    prior_lookup = array_literal(
        [(corpus_votes / corpus_votes.sum()).tolist(), *tld_base_priors.values()],
        "array<double>",
    )
    base_prior = get(
        prior_lookup,
        array_position(array_literal(tld_base_priors, "string"), col("suffix")),
    )
    tld_prior = _dirichlet_smooth(
        col("suffix_votes"), col("domain_votes"), base_prior, settings
    )
    domain_prior = _dirichlet_smooth(
        col("domain_votes"), col("host_votes"), tld_prior, settings
    )
    return joined_df.select("host", "host_votes", domain_prior.alias("domain_prior"))


def _compute_tld_prior(
    corpus_votes: np.ndarray,
    model: LanguageModel,
    tld_languages: str,
    settings: FusionSettings,
) -> list[float]:
    """Return the corpus class distribution with ``suffix_accuracy`` of its mass moved to the TLD's languages."""
    prior = corpus_votes / corpus_votes.sum()
    is_tld_language = np.isin(model.classes, tld_languages.split())
    if is_tld_language.any():
        prior = (
            (1 - settings.suffix_accuracy) * prior
            + settings.suffix_accuracy * is_tld_language / is_tld_language.sum()
        )
    return prior.tolist()


def _dirichlet_smooth(
    votes: Column, own_votes: Column, parent_prior: Column, settings: FusionSettings
) -> Column:
    """Return the Dirichlet posterior mean given ``parent_prior`` and ``votes``, excluding ``own_votes``."""
    other_votes = zip_with(
        votes, own_votes, lambda total, own: greatest(total - own, lit(0.0))
    )
    return _normalize_weights(
        _add_vectors(
            other_votes, transform(parent_prior, lambda prob: prob * settings.smoothing)
        )
    )


def _softmax(rows: DataFrame, logarithms: str, result: str) -> DataFrame:
    rows = rows.withColumn(result, array_max(logarithms))
    probabilities = _normalize_weights(
        transform(logarithms, lambda logit: exp(logit - col(result)))
    )
    return compute_once(rows, **{result: probabilities})


def _normalize_weights(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return transform(weights, lambda weight: weight / total)

    return aggregate(
        weights, lit(0.0), lambda acc, weight: acc + weight, divide_by_total
    )


def _add_vectors(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda x, y: x + y)


def _primary_language_subtag(tag: Column) -> Column:
    return regexp_extract(lower(tag.cast("string")), r"^\s*([a-z0-9]*)", 1)


def _hash_trigrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each letter, and each text's offset into the buckets."""
    code_points, offsets = decode_code_points([b" " + text + b" " for text in texts])
    letters = _build_lowercase_table()[code_points]
    hashes = (
        (letters[:-2] * _TRIGRAM_HASH_MULTIPLIER + letters[1:-1])
        * _TRIGRAM_HASH_MULTIPLIER
        + letters[2:]
    ) * _TRIGRAM_HASH_MULTIPLIER
    letter_indices = np.flatnonzero(letters[1:-1] != 0)
    return (hashes[letter_indices] >> (32 - _BUCKET_BITS)).astype(
        np.intp
    ), np.searchsorted(letter_indices, offsets)


@functools.cache
def _build_lowercase_table() -> np.ndarray:
    """Map letters and marks (vowels in many scripts) to their lowercase code point, and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ),
        np.uint32,
    )

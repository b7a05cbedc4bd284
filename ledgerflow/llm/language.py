"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams (one to
three letters, word edges included) in order of frequency.  A text gets the
language whose profile is nearest to its own by the out-of-place distance: the
sum, over the text's n-grams, of how far each stands from its place in the
profile, and the profile's length for those it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.columns import in_slices, text_slices

UNKNOWN = "und"
PROFILE_SIZE = 400
# Different texts per language, at most, that profiles are learned from.
SAMPLE_TEXTS = 2000
# A language is clearly nearer than another if the sum of the differences over a
# text's n-grams is this many times what differences of random sign would add up
# to.  Texts of a few words never get there.
CLEARLY = 4


@dataclass(frozen=True)
class Profiles:
    """``places[i, j]``: place of n-gram ``grams[i]`` in language ``j``'s profile."""

    languages: tuple[str, ...]
    grams: np.ndarray
    places: np.ndarray


def _letters(texts: pa.Array) -> list[str]:
    """Lower-case texts whose runs of other characters became one blank; empty for
    texts without a letter.  Marks count only where there are letters."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    letters = pc.replace_substring_regex(lower, r"[^\pL\pM]+", " ")
    return pc.if_else(pc.match_substring_regex(lower, r"\pL"), letters, "").to_pylist()


def frequent_grams(letters: str, size: int | None = PROFILE_SIZE) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, most frequent first (ties by code), and their counts.

    A code holds ten bits of each letter's code point below the n-gram's length.
    """
    text = np.frombuffer(f" {letters.strip()} ".encode("utf-32-le"), np.uint32) & np.uint32(1023)
    one = text[text != 32]
    two = (text[:-1] << np.uint32(10)) | text[1:]
    three = (two[:-1] << np.uint32(10)) | text[2:]
    grams = np.concatenate([one, two | np.uint32(1 << 30), three[text[1:-1] != 32] | np.uint32(2 << 30)])
    grams.sort()
    edges = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.diff(np.append(edges, len(grams)))
    order = np.argsort(-counts, kind="stable")[:size]
    return grams[edges[order]], counts[order]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE_TEXTS) -> Profiles:
    """Profiles of all languages in ``labelled``, from at most ``sample``
    different texts each, those with the smallest hashes.

    Rows without text or language are ignored.  The driver receives
    :data:`PROFILE_SIZE` n-grams per language.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    rows = rows.withColumn("hash", F.xxhash64("text"))
    different = rows.select("lang", "hash", F.shiftright("hash", 52).alias("range")).distinct()
    # Counts by range of hashes tell which ranges hold the smallest ones, so that
    # no task ranks all texts of a language.
    lower = Window.partitionBy("lang").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        different.groupBy("lang", "range").agg(F.count("*").alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(lower), F.lit(0))).where(F.col("before") < sample)
    )
    smallest = Window.partitionBy("lang").orderBy("hash")
    limits = (
        different.join(F.broadcast(ranges.select("lang", "range")), ["lang", "range"])
        .withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= sample)
        .groupBy("lang").agg(F.max("hash").alias("limit"))
    )
    chosen = (
        rows.join(F.broadcast(limits), "lang").where(F.col("hash") <= F.col("limit"))
        .groupBy("lang", "hash").agg(F.first("text").alias("text"))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang_name, letters in zip(batch["lang"].to_pylist(), _letters(batch["text"]), strict=True):
                if letters.strip():
                    grams, counts = frequent_grams(letters, None)
                    yield pa.record_batch(
                        {"lang": [lang_name] * len(grams), "gram": grams.astype(np.int64), "n": counts.astype(np.int64)}
                    )

    place = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(place) - 1).where(F.col("place") < PROFILE_SIZE)
        .select("lang", "gram", "place").toPandas()
    )
    languages = tuple(sorted(top["lang"].unique()))
    grams = np.unique(top["gram"].to_numpy(np.int64)).astype(np.uint32)
    places = np.full((len(grams), len(languages)), -1, np.int32)
    column = top["lang"].map({name: j for j, name in enumerate(languages)}).to_numpy(np.int64)
    places[np.searchsorted(grams, top["gram"].to_numpy(np.int64).astype(np.uint32)), column] = top["place"]
    return Profiles(languages, grams, places)


def _distances(letters: str, profiles: Profiles) -> np.ndarray:
    """How far each n-gram of a text (rows) stands from its place in each language."""
    grams, _ = frequent_grams(letters)
    at = np.minimum(np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1)
    places = np.where((profiles.grams[at] == grams)[:, None], profiles.places[at], -1)
    return np.where(places < 0, PROFILE_SIZE, np.abs(places - np.arange(len(grams))[:, None]))


def nearest_language(letters: str, profiles: Profiles) -> tuple[str, float]:
    """The nearest language (first by name on a tie) and its closeness, 0 to 1."""
    if not letters.strip() or not profiles.languages:
        return UNKNOWN, 0.0
    distances = _distances(letters, profiles)
    distance = distances.sum(axis=0)
    best = int(distance.argmin())
    return profiles.languages[best], 1 - float(distance[best]) / (PROFILE_SIZE * len(distances))


def checked_label(letters: str, label: str | None, profiles: Profiles) -> str | None:
    """The label of a text, or the nearest language if there is no label or that
    language is clearly nearer than the label's; None for letterless texts."""
    if not letters.strip():
        return None
    if label is None:
        return nearest_language(letters, profiles)[0]
    if label not in profiles.languages:
        return label
    distances = _distances(letters, profiles)
    best = int(distances.sum(axis=0).argmin())
    nearer = (distances[:, profiles.languages.index(label)] - distances[:, best]).astype(float)
    return profiles.languages[best] if nearer.sum() > CLEARLY * np.sqrt((nearer**2).sum()) else label


def has_letters(text: Column | str) -> Column:
    """Whether there is anything in a text to tell a language by; false for null."""

    def run(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(pc.fill_null(texts, ""), r"\pL")

    return F.arrow_udf(run, "boolean")(text)


def identify(text: Column | str, profiles: Profiles) -> Column:
    """(lang, score) of each whole text; ``und`` and 0 for null and letterless texts,
    and for all texts if the profiles have no language."""

    def predict(texts: pa.Array) -> pa.Array:
        found = [nearest_language(letters, profiles) for letters in _letters(texts)]
        names, scores = zip(*found, strict=True) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    def run(texts: pa.Array) -> pa.Array:
        return in_slices(predict, texts)

    return F.arrow_udf(run, "lang string, score double")(text)


def check_labels(text: Column | str, label: Column | str, profiles: Profiles) -> Column:
    """Each text's label, filled in where it is missing and corrected where another
    language is clearly nearer; null for null and letterless texts."""

    def run(texts: pa.Array, labels: pa.Array) -> pa.Array:
        found = []
        for part in text_slices(pa.record_batch({"text": texts, "label": labels}), "text"):
            rows = zip(_letters(part["text"]), part["label"].to_pylist(), strict=True)
            found += [checked_label(letters, given, profiles) for letters, given in rows]
        return pa.array(found, pa.string())

    return F.arrow_udf(run, "string")(text, label)

"""Fuzzy merging: grading candidate pairs, accepted edges, near misses for review, and the
two-round identity resolution that combines exact and fuzzy passes.

Grades and sound matching are built-in expressions over the names' token arrays, so they run
in the same pass that pairs the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinimerge.operators import identity
from clinimerge.operators.common import checkpoint

MERGE_SCORES = (1, 6)
NEAR_MISS_ABOVE = 6

#: Words that tie a record to another person's name, as in "baby of" or "wife of".
KIN_WORDS = ("baby", "child", "daughter", "father", "husband", "mother", "of", "son", "wife", "bo", "do", "so", "wo")
#: Years between the birth years of one person, allowing for guessed ages.
SAME_PERSON_YEARS = 5

# How well one word stands for another, from the same word to no likeness.
SAME, INITIAL, BEGINNING, ONE_TYPO, TWO_TYPOS, UNLIKE = 0, 1, 2, 3, 4, 9


def _words(name: str) -> Column:
    return F.filter(F.split(F.col(name), " "), lambda w: (w != "") & ~w.isin(*KIN_WORDS))


def _likeness(a: Column, b: Column) -> Column:
    shorter = F.least(F.length(a), F.length(b))
    typos = F.levenshtein(a, b)
    return (
        F.when(a == b, SAME)
        .when((shorter == 1) & (F.substring(a, 1, 1) == F.substring(b, 1, 1)), INITIAL)
        .when((shorter >= 3) & (a.startswith(b) | b.startswith(a)), BEGINNING)
        .when((shorter >= 4) & (typos <= 1), ONE_TYPO)
        .when((shorter >= 6) & (typos <= 2), TWO_TYPOS)
        .otherwise(UNLIKE)
    )


def name_grade() -> Column:
    """Grade of a pair of names: 0 nothing in common, 1-6 one person, 7-17 worth a review.

    1: the same words in another order, or written together. 2: one name lacks some words of
    the other, but has two or more. 3-6: every word of the shorter name has a counterpart, the
    weakest being an initial, a beginning, a word with one typo or with two. 7-11: only some
    words agree, graded by how well the best pair of words does. Where birth years, genders or
    a kinship word on one side speak against one person, a grade of 1-6 becomes 12-17.
    """
    a, b = _words("a_name"), _words("b_name")
    fewer, more = F.when(F.size(a) <= F.size(b), a).otherwise(b), F.when(F.size(a) <= F.size(b), b).otherwise(a)
    best = F.transform(fewer, lambda w: F.array_min(F.transform(more, lambda v: _likeness(w, v))))
    weakest, strongest = F.array_max(best), F.array_min(best)
    alone = (F.size(fewer) == 1) & (F.size(more) > 1)
    grade = (
        F.when((F.size(fewer) == 0) | (strongest == UNLIKE), 0)
        .when((F.array_sort(a) == F.array_sort(b)) | (F.array_join(a, "") == F.array_join(b, "")), 1)
        .when(alone | (weakest == UNLIKE), 7 + strongest)
        .otherwise(2 + weakest)
    )
    kin = [F.arrays_overlap(F.split(F.col(n), " "), F.array(*map(F.lit, KIN_WORDS))) for n in ("a_name", "b_name")]
    years = F.abs(F.col("a_birthyear") - F.col("b_birthyear")) > SAME_PERSON_YEARS
    against = F.coalesce(years, F.lit(False)) | F.coalesce(F.col("a_gender") != F.col("b_gender"), F.lit(False)) | (kin[0] != kin[1])
    return F.when(grade.between(*MERGE_SCORES) & against, grade + 11).otherwise(grade)


def score_candidate_pairs(matched_pairs: DataFrame) -> DataFrame:
    """Adds ``score`` to edit-distance-matched candidate pairs; matched pairs need no grade (NULL)."""
    return matched_pairs.withColumn("score", F.when(~F.col("matched"), name_grade()).cast("int"))


def accepted_match_edges(scored: DataFrame) -> DataFrame:
    """Fuzzy merge edges (higher person id to lower): edit-distance matches and grades 1-6."""
    lo, hi = MERGE_SCORES
    return (
        scored.where(F.col("matched") | F.col("score").between(lo, hi))
        .select("labname", F.col("a_personid").alias("src"), F.col("b_personid").alias("dst"))
        .distinct()
    )


def near_misses(scored: DataFrame, live_ids: DataFrame | None = None) -> DataFrame:
    """Both sides of unmatched pairs graded above 6, one row per side, when both ids still exist."""
    nm = scored.where(~F.col("matched") & (F.col("score") > NEAR_MISS_ABOVE))
    if live_ids is not None:
        live = live_ids.select(F.col("personid").alias("_live")).distinct()
        nm = nm.join(live, nm.a_personid == live._live, "left_semi").join(live, nm.b_personid == live._live, "left_semi")
    sides = F.array(
        F.struct(F.lit("a").alias("side"), F.col("a_personid").alias("personid"), F.col("a_name").alias("name"),
                 F.col("a_birthyear").alias("birthyear"), F.col("a_gender").alias("gender")),
        F.struct(F.lit("b").alias("side"), F.col("b_personid").alias("personid"), F.col("b_name").alias("name"),
                 F.col("b_birthyear").alias("birthyear"), F.col("b_gender").alias("gender")),
    )
    return nm.select("labname", "keytype", "a_personid", "b_personid", "score", F.inline(sides)).distinct()


def block_pairs(records: DataFrame, with_email: bool = False) -> DataFrame:
    """Candidate pairs keeping the block type (pid, mobile and optionally email)."""
    blocks = identity.blocking_keys(records)
    if with_email and "emailid" in records.columns:
        blocks = blocks.unionByName(
            records.where(F.col("emailid").isNotNull())
            .select("personid", "labname", F.lit("email").alias("keytype"), F.col("emailid").alias("keyvalue"))
            .distinct()
        )
    return identity.candidate_pairs_by_block(blocks, records)


def fuzzy_pass(records: DataFrame) -> DataFrame:
    """One fuzzy pass: pairs, grades, accepted edges, and the mapping they lead to."""
    people = identity.undated(records)
    pairs = identity.candidate_pairs(identity.blocking_keys(people), people).where("candidate")
    return identity.propagate_min_id(accepted_match_edges(score_candidate_pairs(identity.match_by_edit_distance(pairs))), hops=None)


def resolve_identities(records: DataFrame, rounds: int = 2, exact_keys=identity.EXACT_KEYS):
    """Assigns every record its final person id.

    Each round runs the exact passes (patient id, then both phones) and then one fuzzy pass,
    each followed to the end of its chains, relabelling after each. Returns the relabelled records (with
    ``initialpersonid``) and the list of (pass name, mapping) pairs of all passes.
    """
    recs = records.withColumn("initialpersonid", F.col("personid"))
    mappings = []
    for r in range(1, rounds + 1):
        recs, exact_maps = identity.exact_merge(recs, exact_keys, hops=None)
        mappings += [(f"round{r}_{k}", m) for k, m in exact_maps]
        mapping = fuzzy_pass(recs)
        if not mapping.isEmpty():
            recs = checkpoint(identity.relabel(recs, mapping), "relabel")
        mappings.append((f"round{r}_fuzzy", mapping))
    return recs, mappings


# ---------------------------------------------------------------- sound matching

SOUND_DISTANCE = 2
SOUND_YEARS = 5


def match_by_sound(pairs: DataFrame) -> DataFrame:
    """Candidate pairs whose names sound alike.

    Words are compared by position over the shorter name: each must have the Soundex code of
    its counterpart and be within edit distance 2. Two-word names with the same first word need
    only the same code on the second. Birth years must be unknown or within 5. Only matching
    pairs are returned.
    """
    a, b = F.split("a_name", " "), F.split("b_name", " ")
    aligned = F.arrays_zip(F.slice(a, 1, F.least(F.size(a), F.size(b))).alias("a"), F.slice(b, 1, F.least(F.size(a), F.size(b))).alias("b"))
    sounds = lambda w: F.soundex(w["a"]) == F.soundex(w["b"])
    alike = F.forall(aligned, lambda w: sounds(w) & (F.levenshtein(w["a"], w["b"]) <= SOUND_DISTANCE))
    second = (F.size(a) == 2) & (F.size(b) == 2) & (a[0] == b[0]) & (F.soundex(a[1]) == F.soundex(b[1]))
    years = F.coalesce(F.abs(F.col("a_birthyear") - F.col("b_birthyear")) <= SOUND_YEARS, F.lit(True))
    return (
        pairs.where(years & (F.col("a_name") != "") & (F.col("b_name") != "") & (alike | second))
        .select("labname", "a_personid", "b_personid", "a_name", "b_name", "a_birthyear", "b_birthyear", F.lit(True).alias("soundmatch"))
        .distinct()
    )

"""Person master maintenance: redirect logs, rewriting retired ids in facts, person-record upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimerge.operators.identity import propagate_min_id


def build_redirects(mappings: Sequence[DataFrame], published: DataFrame | None = None, hops: int = 4) -> DataFrame:
    """Unite the merge mappings of a run, follow them ``hops`` hops, and keep retired ids.

    Each mapping has (src, dst). With ``published`` (a frame of person ids already handed
    out), only redirects of published ids are logged. ``applied`` starts false.
    """
    edges = None
    for m in mappings:
        e = m.select("src", "dst").where(F.col("src") != F.col("dst"))
        edges = e if edges is None else edges.unionByName(e)
    redirects = propagate_min_id(edges.distinct(), hops=hops)
    if published is not None:
        redirects = redirects.join(published.select(F.col("personid").alias("src")).distinct(), "src", "left_semi")
    return redirects.withColumn("applied", F.lit(False))


def extend_redirects(logged: DataFrame | None, new: DataFrame) -> DataFrame:
    """The redirect log with a run's redirects: one successor for each retired id.

    A new successor replaces the logged one. Logged redirects to an id that is now retired
    itself lead on to its successor.
    """
    if logged is None:
        return new
    kept = logged.join(new.select("src"), "src", "left_anti")
    onward = new.select(F.col("src").alias("dst"), F.col("dst").alias("_next"))
    kept = kept.join(onward, "dst", "left").select("src", F.coalesce("_next", "dst").alias("dst"), "applied")
    return kept.unionByName(new.select("src", "dst", "applied"))


def apply_redirects(table: DataFrame, redirects: DataFrame, id_col: str = "personid", touched_col: str | None = None) -> DataFrame:
    """Rewrites retired person ids to their successors; ``redirected`` tells which rows changed.

    ``touched_col`` (an update-time column) is set to the current time on changed rows.
    """
    r = redirects.select(F.col("src").alias("_src"), F.col("dst").alias("_dst"))
    out = table.join(r, table[id_col] == r._src, "left")
    changed = F.col("_dst").isNotNull() & (F.col("_dst") != F.col(id_col))
    out = out.withColumn("redirected", F.coalesce(changed, F.lit(False)))
    if touched_col:
        out = out.withColumn(touched_col, F.when(F.col("redirected"), F.current_timestamp()).otherwise(F.col(touched_col)))
    return out.withColumn(id_col, F.when(F.col("redirected"), F.col("_dst")).otherwise(F.col(id_col))).drop("_src", "_dst")


def mark_applied(redirects: DataFrame, applied_ids: DataFrame) -> DataFrame:
    """Marks redirects whose source id was rewritten as applied."""
    done = applied_ids.select(F.col("src").alias("_done")).distinct().withColumn("_flag", F.lit(True))
    return (
        redirects.join(done, redirects.src == done._done, "left")
        .withColumn("applied", F.col("applied") | F.coalesce(F.col("_flag"), F.lit(False)))
        .drop("_done", "_flag")
    )


RECORD_KEYS = ("patientid", "patienthash", "labname")


def upsert_person_records(history: DataFrame | None, resolved: DataFrame, blacklist: DataFrame | None) -> DataFrame:
    """Fold resolved records into the stored person history.

    Per (patient id, fingerprint, tenant) the distinct union of old and new versions is kept
    under the new person id. A phone or e-mail that is blacklisted for the tenant is blanked.
    """
    if history is None:
        return _without_listed(resolved, blacklist).distinct()
    ids = resolved.groupBy(*RECORD_KEYS).agg(F.min("personid").alias("_newid"))
    cond = [history[k].eqNullSafe(ids[k]) for k in RECORD_KEYS]
    old = history.join(ids, cond, "left").select(
        *[history[c] for c in history.columns if c != "personid"],
        F.coalesce(F.col("_newid"), history["personid"]).alias("personid"),
    )
    return _without_listed(old.select(*resolved.columns).unionByName(resolved), blacklist).distinct()


def _without_listed(records: DataFrame, blacklist: DataFrame | None) -> DataFrame:
    """Blank phones and e-mails that the tenant's blacklist names, on old and new records alike."""
    if blacklist is None:
        return records
    for col, kind in (("mobile", "mobile"), ("alternatemobile", "mobile"), ("email", "email")):
        listed = blacklist.where(F.col("kind") == kind).select(
            F.col("identifier").alias(col), "labname", F.lit(True).alias("_listed")
        ).distinct()
        records = records.join(listed, [col, "labname"], "left").select(
            *(F.when(F.col("_listed").isNull(), F.col(c)).alias(c) if c == col else F.col(c) for c in records.columns)
        )
    return records

"""Publishing a reviewed merge run: stored persons, facts and the redirect log after it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimerge.operators.common import asc_nulls_last, checkpoint, top1

#: Two people whose birth years lie this far apart are not one; a fuzzy merge of them is held back.
CONTRADICTORY_YEARS = 15


@dataclass(frozen=True)
class PublishedRun:
    """``moves``: facts whose person changed. The others are whole tables after the run, but for ``held_back``."""

    moves: DataFrame
    records: DataFrame
    facts: DataFrame
    redirects: DataFrame
    held_back: DataFrame


def _sorted_in(table: DataFrame) -> DataFrame:
    """A table that grows with the stored persons, for a join: both sides are sorted and merged where they
    lie. The runs' many passes would otherwise gather it on the driver again and again."""
    return table.hint("merge")


def apply_merges(records: DataFrame, merges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(final person of every stored person id, merges held back), pass by pass in ascending order.

    Fuzzy merges, those with a grade, are held back if a record of either side, as the pass
    starts, has a birth year that contradicts one of the other side. Of what is left the smallest
    successor of an id counts. Ids match within a tenant only.
    """
    persons = records.groupBy("labname", F.col("personid").alias("startid")).agg(F.min("birthyear").alias("oldest"), F.max("birthyear").alias("youngest"))
    persons, held_back = checkpoint(persons.withColumn("personid", F.col("startid")), "persons"), merges.limit(0)
    order = [asc_nulls_last("toid"), asc_nulls_last("grade"), asc_nulls_last("pass")]
    for passno in sorted(r["passno"] for r in merges.where("passno IS NOT NULL").select("passno").distinct().collect()):
        years = persons.groupBy("labname", "personid").agg(F.min("oldest").alias("oldest"), F.max("youngest").alias("youngest"))
        side = lambda end: _sorted_in(years.select("labname", F.col("personid").alias(f"{end}id"), F.struct("oldest", "youngest").alias(end)))
        judged = merges.where(F.col("passno") == passno).distinct().join(side("from"), ["labname", "fromid"], "left").join(side("to"), ["labname", "toid"], "left")
        apart = F.greatest(F.col("from.youngest") - F.col("to.oldest"), F.col("to.youngest") - F.col("from.oldest"))
        contradictory = F.col("grade").isNotNull() & F.coalesce(apart >= CONTRADICTORY_YEARS, F.lit(False))
        judged = checkpoint(judged.select(*merges.columns, contradictory.alias("held")), "judged-merges")
        held_back = held_back.unionByName(judged.where("held").drop("held"))
        step = top1(judged.where("NOT held"), ["labname", "fromid"], order).select("labname", F.col("fromid").alias("personid"), "toid")
        persons = persons.join(_sorted_in(step), ["labname", "personid"], "left").withColumn("personid", F.coalesce("toid", "personid")).drop("toid")
        persons = checkpoint(persons, "persons")
    return persons.select("labname", "startid", "personid"), held_back


def follow_redirects(redirects: DataFrame, live: DataFrame) -> DataFrame:
    """The first live id that each retired id leads to: ``labname, retiredid, startid``.

    Every level follows its own answers, so its reach doubles. Dead ends and circles have no row.
    """
    alive = live.select("labname", F.col("startid").alias("successorid"), F.lit(True).alias("found"))
    links = redirects.where("successorid IS NOT NULL").groupBy("labname", "retiredid").agg(F.min("successorid").alias("successorid"))
    links = links.join(_sorted_in(live.select("labname", F.col("startid").alias("retiredid"))), ["labname", "retiredid"], "left_anti")
    links = checkpoint(links.join(_sorted_in(alive), ["labname", "successorid"], "left").select("labname", "retiredid", "successorid", F.coalesce("found", F.lit(False)).alias("found")), "redirect-links")
    for _ in range(links.count().bit_length()):
        open_links = links.where("NOT found")
        if open_links.isEmpty():
            break
        onward = links.select("labname", F.col("retiredid").alias("successorid"), F.struct("successorid", "found").alias("next"))
        longer = open_links.join(_sorted_in(onward), ["labname", "successorid"]).select("labname", "retiredid", "next.successorid", "next.found")
        links = checkpoint(links.where("found").unionByName(longer), "redirect-links")
    return links.where("found").select("labname", "retiredid", F.col("successorid").alias("startid"))


def publish_run(records: DataFrame, merges: DataFrame, redirects: DataFrame, facts: DataFrame) -> PublishedRun:
    """Apply a reviewed run to the stored records and bring every fact to a surviving person.

    A fact whose person was gone before the run first follows the redirect log, whether or not
    a redirect counts as applied. Facts that lead to nobody keep their id.
    """
    final, held_back = apply_merges(records, merges)
    followed = checkpoint(follow_redirects(redirects, final), "followed-redirects")
    ended = final.select("labname", "startid", F.col("personid").alias("newid"))
    known = ended.withColumnRenamed("startid", "personid").withColumn("redirected", F.lit(False))
    gone = followed.join(_sorted_in(ended), ["labname", "startid"]).select("labname", F.col("retiredid").alias("personid"), "newid", F.lit(True).alias("redirected"))
    changed = checkpoint(known.unionByName(gone).where("personid != newid"), "changed-persons")
    changes = _sorted_in(changed)

    placed = facts.join(changes, ["labname", "personid"], "left")
    moves = placed.where("newid IS NOT NULL").select("facttable", "factid", "labname", F.col("personid").alias("oldpersonid"), F.col("newid").alias("personid"), "redirected")
    renamed = lambda table, source: table.withColumn("personid", F.coalesce("newid", "personid")).select(*source.columns)

    # A redirect is done when facts have followed it, or when it now leads to where its person ended.
    retired = records.where("published").select("labname", "personid").distinct().join(_sorted_in(changed.where("NOT redirected")), ["labname", "personid"])
    logged = redirects.join(_sorted_in(changed.where("redirected").select("labname", F.col("personid").alias("retiredid"), "newid")), ["labname", "retiredid"], "left")
    logged = logged.withColumn("applied", F.col("applied") | F.col("newid").isNotNull()).withColumn("successorid", F.coalesce("newid", "successorid"))
    new = retired.select("labname", F.col("personid").alias("retiredid"), F.col("newid").alias("successorid"), F.lit(True).alias("applied"))
    kept = logged.join(_sorted_in(new.select("labname", "retiredid")), ["labname", "retiredid"], "left_anti")
    log = kept.select(*redirects.columns).unionByName(new, allowMissingColumns=True)
    return PublishedRun(moves, renamed(records.join(changes, ["labname", "personid"], "left"), records), renamed(placed, facts), log, held_back)

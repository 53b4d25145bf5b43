"""Identity resolution: identifier evidence, blacklists, match keys, exact and fuzzy edges,
bounded min-id propagation and relabelling.

Person ids start as the id of the record's fingerprint and only ever decrease; a merge
always points from a higher id to a lower one and never crosses tenants.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinimerge.functions.text import empty_to_null, micros, whole_days
from clinimerge.operators.cleanse import dedupe_registrations
from clinimerge.operators.common import asc_nulls_last, checkpoint, dense_ids, top1

# Identifiers with more distinct names than this are shared and identify nobody.
SHARED_LIMITS = {"mobile": 10, "email": 10, "patientid": 4, "uid": 4}

EVIDENCE_KINDS = ("patientid", "mobile", "email")


# ---------------------------------------------------------------- evidence and blacklists


def identifier_evidence(cleansed: DataFrame, kinds=EVIDENCE_KINDS) -> DataFrame:
    """Which names used which identifier: distinct (kind, identifier, labname, patienthash, name, deceased).

    Only rows with a name or a deceased flag count. Landing registrations carry no
    deceased flag, so it is NULL unless the input has a ``deceased`` column.
    """
    deceased = F.col("deceased") if "deceased" in cleansed.columns else F.lit(None).cast("boolean")
    sources = {
        "patientid": [empty_to_null("patientid")],
        "mobile": [F.col("validprimary"), F.col("alternatemobile")],
        "email": [F.col("email")],
        "uid": [F.col("uid")] if "uid" in cleansed.columns else [],
    }
    structs = [F.struct(F.lit(k).alias("kind"), c.alias("identifier")) for k in kinds for c in sources[k]]
    return (
        cleansed.where(F.col("name").isNotNull() | deceased.isNotNull())
        .select("labname", "patienthash", "name", deceased.alias("deceased"), F.inline(F.array(*structs)))
        .where(F.col("identifier").isNotNull())
        .select("kind", "identifier", "labname", "patienthash", "name", "deceased")
        .distinct()
    )


def collect_identifier_evidence(evidence: DataFrame | None, cleansed: DataFrame) -> DataFrame:
    """Accumulate evidence across batches: the union of stored and new evidence, as a set."""
    new = identifier_evidence(cleansed)
    if evidence is None:
        return new
    keys = ["kind", "identifier", "labname", "patienthash", "name"]
    fresh = new.join(evidence.select(*keys), [new[k].eqNullSafe(evidence[k]) for k in keys], "left_anti")
    return evidence.select(*new.columns).unionByName(fresh)


def find_shared_identifiers(evidence: DataFrame, limits: dict[str, int] = SHARED_LIMITS) -> DataFrame:
    """Blacklist: identifiers with more distinct names than their kind's limit, or a deceased holder."""
    limit = F.create_map(*[F.lit(x) for kv in limits.items() for x in kv])
    counts = evidence.groupBy("kind", "identifier", "labname").agg(
        F.count_distinct("name").alias("names_count"),
        F.coalesce(F.bool_or(F.coalesce("deceased", F.lit(False))), F.lit(False)).alias("deceased"),
    )
    return counts.where((F.col("names_count") > F.try_element_at(limit, F.col("kind"))) | F.col("deceased"))


# ---------------------------------------------------------------- match keys


def _surrogate(df: DataFrame, value_col: str, kind: str, index: DataFrame, blacklist: DataFrame | None, out: str) -> DataFrame:
    ids = index.where(F.col("kind") == kind).select(
        F.col("value").alias("_v"), F.col("labname").alias("_l"), F.col("id").alias(out)
    )
    joined = df.join(ids, (df[value_col] == ids._v) & (df.labname == ids._l), "left").drop("_v", "_l")
    if blacklist is None:
        return joined
    bl_kind = "mobile" if kind == "mobile" else kind
    bl = blacklist.where(F.col("kind") == bl_kind).select(
        F.col("identifier").alias("_bv"), F.col("labname").alias("_bl"), F.lit(True).alias("_listed")
    )
    joined = joined.join(bl, (joined[value_col] == bl._bv) & (joined.labname == bl._bl), "left")
    return joined.withColumn(out, F.when(F.col("_listed").isNull(), F.col(out))).drop("_bv", "_bl", "_listed")


def attach_match_keys(
    records: DataFrame, index: DataFrame, blacklist: DataFrame | None, ids_from_index: bool = False
) -> DataFrame:
    """Adds the initial person id and the usable match-key surrogates to deduplicated records.

    personid is the dense rank of (patienthash, labname), or with ``ids_from_index`` the
    fingerprint's id in the identifier index, which stays the same from one load to the
    next. pid, mobileid and alternatemobileid are identifier-index ids, NULL when the
    identifier is blacklisted for the tenant.
    """
    if ids_from_index:
        persons = index.where(F.col("kind") == "patienthash").select(
            F.col("value").alias("patienthash"), "labname", F.col("id").alias("personid")
        )
    else:
        persons = dense_ids(
            records.select("patienthash", "labname").distinct(), ["patienthash", "labname"], id_col="personid"
        )
    out = records.join(persons, ["patienthash", "labname"])
    out = _surrogate(out, "patientid", "patientid", index, blacklist, "pid")
    out = _surrogate(out, "mobile", "mobile", index, blacklist, "mobileid")
    out = _surrogate(out, "alternatemobile", "mobile", index, blacklist, "alternatemobileid")
    return out


def match_records(cleansed: DataFrame, index: DataFrame, blacklist: DataFrame | None, ids_from_index: bool = False) -> DataFrame:
    """Deduplicated registrations with person ids, match keys and their dedupe-group key."""
    return attach_match_keys(dedupe_registrations(cleansed), index, blacklist, ids_from_index)


def attach_email_ids(records: DataFrame, index: DataFrame, blacklist: DataFrame | None) -> DataFrame:
    """Adds the e-mail surrogate after matching, NULL when the address is blacklisted."""
    return _surrogate(records, "email", "email", index, blacklist, "emailid")


# ---------------------------------------------------------------- exact edges and propagation


def exact_match_edges(records: DataFrame, key: str) -> DataFrame:
    """Edges from every person id in a (labname, key, name) group to the group's minimum.

    The minimum is a partial aggregate and the edges come from joining it back, so a hot
    group is combined map-side and split by adaptive skew-join handling.
    """
    rows = records.where(F.col(key).isNotNull() & F.col("name").isNotNull()).select(
        "labname", F.col(key).alias("_k"), "name", "personid"
    )
    mins = rows.groupBy("labname", "_k", "name").agg(F.min("personid").alias("dst"))
    return (
        rows.join(mins, ["labname", "_k", "name"])
        .where(F.col("personid") != F.col("dst"))
        .select(F.lit(key).alias("keykind"), "labname", F.col("personid").alias("src"), "dst")
        .distinct()
    )


def _step(edges: DataFrame, best: DataFrame) -> DataFrame:
    b = best.select(F.col("src").alias("_mid"), F.col("dst").alias("_mdst"))
    return (
        edges.join(b, edges.dst == b._mid, "left")
        .select("src", F.least(F.col("dst"), F.coalesce(F.col("_mdst"), F.col("dst"))).alias("dst"))
        .groupBy("src")
        .agg(F.min("dst").alias("dst"))
    )


def propagate_min_id(edges: DataFrame, hops: int | None = 4) -> DataFrame:
    """For each source id, the smallest id reachable along directed edges within ``hops`` edges.

    Level 1 is each id's smallest direct target; level k takes, over all direct targets,
    the smaller of the target and its level k-1 answer. Edges are never followed
    backwards, so this is not connected components. ``hops=None`` goes on until nothing
    changes; there each level also follows its own answers, which doubles its reach, so a chain
    of a thousand ids takes about ten levels. Each level is checkpointed, and the loop stops
    early once a level changes nothing (every later level would equal it).
    """
    e = checkpoint(edges.select("src", "dst").distinct(), "edges")
    if e.isEmpty():
        return e
    best = checkpoint(e.groupBy("src").agg(F.min("dst").alias("dst")), "reach")
    level = 1
    while hops is None or level < hops:
        nxt = _step(e, best)
        nxt = checkpoint(nxt if hops else _step(nxt, best), "reach")
        level += 1
        changed = nxt.join(best.withColumnRenamed("dst", "_old"), "src").where(F.col("dst") != F.col("_old"))
        if changed.isEmpty():
            return nxt
        best = nxt
    return best


def relabel(records: DataFrame, mapping: DataFrame, id_col: str = "personid") -> DataFrame:
    """Each record's person id becomes its mapped id when it has one."""
    m = mapping.select(F.col("src").alias("_src"), F.col("dst").alias("_dst"))
    return (
        records.join(m, records[id_col] == m._src, "left")
        .withColumn(id_col, F.coalesce(F.col("_dst"), F.col(id_col)))
        .drop("_src", "_dst")
    )


EXACT_KEYS = ("pid", "mobileid", "alternatemobileid")


def exact_merge(records: DataFrame, keys=EXACT_KEYS, hops: int | None = 4):
    """Exact-key passes in order; each builds edges on the current ids, propagates and relabels
    (a pass without edges leaves the records as they are).

    Returns the relabelled records and the list of (key, mapping) pairs.
    """
    mappings = []
    for key in keys:
        mapping = propagate_min_id(exact_match_edges(records, key), hops)
        if not mapping.isEmpty():
            records = checkpoint(relabel(records, mapping), "relabel")
        mappings.append((key, mapping))
    return records, mappings


# ---------------------------------------------------------------- blocking and candidates


def blocking_keys(records: DataFrame) -> DataFrame:
    """One row per (personid, labname, keytype, keyvalue); both phone columns are type 'mobile'."""
    keys = F.array(
        F.struct(F.lit("pid").alias("keytype"), F.col("pid").alias("keyvalue")),
        F.struct(F.lit("mobile").alias("keytype"), F.col("mobileid").alias("keyvalue")),
        F.struct(F.lit("mobile").alias("keytype"), F.col("alternatemobileid").alias("keyvalue")),
    )
    return (
        records.select("personid", "labname", F.inline(keys))
        .where(F.col("keyvalue").isNotNull())
        .distinct()
    )


def shared_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks of two or more persons. Most hold one and so no pair; they go before names and copies travel."""
    block = Window.partitionBy("labname", "keytype", "keyvalue")
    ends = blocks.withColumn("_least", F.min("personid").over(block)).withColumn("_most", F.max("personid").over(block))
    return ends.where("_least < _most").drop("_least", "_most")


PAIR_SIDE = ("personid", "name", "birthyear", "gender", "joiningdate")
#: Tasks over which the pairs of one block are spread.
BLOCK_SHARES = 8


def candidate_pairs(blocks: DataFrame, records: DataFrame) -> DataFrame:
    """Pairs of named records sharing a block within a tenant, higher person id first
    (see :func:`candidate_pairs_by_block`), one row per pair whatever blocks it shares."""
    return _pairs(blocks, records).drop("keytype").distinct()


def candidate_pairs_by_block(blocks: DataFrame, records: DataFrame) -> DataFrame:
    """As :func:`candidate_pairs`, with the type of the block: one row per pair and type."""
    return _pairs(blocks, records).distinct()


def undated(records: DataFrame) -> DataFrame:
    """Records without joining dates, for pairs that don't need them: a frequent visitor is then one side, not many."""
    return records.withColumn("joiningdate", F.lit(None).cast(records.schema["joiningdate"].dataType))


def _pairs(blocks: DataFrame, records: DataFrame) -> DataFrame:
    """Pairs of named records sharing a block within a tenant, higher person id first, once per block.

    Records are reduced to distinct (block, person, name, birth year, gender, joining date)
    before the equi-join on the block, so repeated records of a person add no pairs.
    ``candidate`` marks pairs whose birth years are unknown or less than 15 apart.
    """
    side = (
        shared_blocks(blocks).join(records.select("labname", *PAIR_SIDE), ["personid", "labname"])
        .where(F.col("name").isNotNull())
        .select("labname", "keytype", "keyvalue", *PAIR_SIDE)
        .distinct()
    )
    # A frequent visitor makes a large block: each share of one side meets a copy of the other.
    share = F.pmod(F.xxhash64("personid"), F.lit(BLOCK_SHARES)).cast("int").alias("share")
    copies = F.explode(F.sequence(F.lit(0), F.lit(BLOCK_SHARES - 1))).alias("share")
    a = side.select("labname", "keytype", "keyvalue", share, *[F.col(c).alias("a_" + c) for c in PAIR_SIDE])
    b = side.select("labname", "keytype", "keyvalue", copies, *[F.col(c).alias("b_" + c) for c in PAIR_SIDE])
    pairs = a.join(b, ["labname", "keytype", "keyvalue", "share"]).where(F.col("a_personid") > F.col("b_personid"))
    days = F.abs(
        whole_days(F.col("a_joiningdate"), F.col("b_joiningdate"))
    )
    cand = F.col("a_birthyear").isNull() | F.col("b_birthyear").isNull() | (
        F.abs(F.col("a_birthyear") - F.col("b_birthyear")) < 15
    )
    return pairs.select(
        "labname", "keytype", "a_personid", "b_personid", "a_name", "b_name", "a_birthyear", "b_birthyear",
        "a_gender", "b_gender", days.alias("days_apart"), cand.alias("candidate"),
    )


def edit_distance_match(a_name="a_name", b_name="b_name") -> Column:
    """Names equal, or close: lengths > 5, distance <= 1 and the same first 3 letters, or
    lengths > 8, distance <= 2 and the same first 4 letters, plus the age and gender test."""
    a, b = F.col(a_name), F.col(b_name)
    la, lb = F.length(a), F.length(b)
    d = F.levenshtein(a, b)
    close = ((la > 5) & (lb > 5) & d.between(0, 1) & (F.substring(a, 1, 3) == F.substring(b, 1, 3))) | (
        (la > 8) & (lb > 8) & d.between(0, 2) & (F.substring(a, 1, 4) == F.substring(b, 1, 4))
    )
    years_ok = F.coalesce(F.abs(F.col("a_birthyear") - F.col("b_birthyear")) <= 5, F.lit(True))
    gender_ok = F.coalesce(F.col("a_gender") == F.col("b_gender"), F.lit(True))
    return (a == b) | (close & years_ok & gender_ok)


def match_by_edit_distance(pairs: DataFrame) -> DataFrame:
    """Candidate pairs with ``matched``: equal names, or a small edit distance with compatible age and gender."""
    return pairs.where("candidate").withColumn("matched", F.coalesce(edit_distance_match(), F.lit(False)))


def pull_related_history(batch: DataFrame, history: DataFrame) -> DataFrame:
    """The batch plus every stored record sharing a patient id or phone id with it (one hop).

    The two phone columns match each other. ``from_history`` marks the added records.
    """
    def phone_keys(df):
        return (
            df.select("labname", F.explode(F.array("mobileid", "alternatemobileid")).alias("_k"))
            .where(F.col("_k").isNotNull())
            .distinct()
        )

    pid_keys = batch.where(F.col("pid").isNotNull()).select("labname", F.col("pid").alias("_k")).distinct()
    ph = phone_keys(batch)
    by_pid = history.join(pid_keys, (history.labname == pid_keys.labname) & (history.pid == pid_keys._k), "left_semi")
    by_m = history.join(ph, (history.labname == ph.labname) & (history.mobileid == ph._k), "left_semi")
    by_a = history.join(ph, (history.labname == ph.labname) & (history.alternatemobileid == ph._k), "left_semi")
    related = by_pid.unionByName(by_m).unionByName(by_a).distinct().withColumn("from_history", F.lit(True))
    return batch.withColumn("from_history", F.lit(False)).unionByName(related).distinct()


# ---------------------------------------------------------------- record maintenance


def _phones(records: DataFrame, *cols) -> DataFrame:
    """One row per record and phone id (either phone column)."""
    return records.select(*cols, F.explode(F.array("mobileid", "alternatemobileid")).alias("phone")).where(
        F.col("phone").isNotNull()
    )


def min_person_per_patient(records: DataFrame) -> DataFrame:
    """Smallest person id per (labname, patientid) over its own records and same-name
    records sharing a phone id with one of them (either column against either), one hop."""
    own = records.where(F.col("patientid").isNotNull()).select("labname", "patientid", "personid")
    mine = _phones(records.where(F.col("patientid").isNotNull() & F.col("name").isNotNull()), "labname", "patientid", "name").distinct()
    # Only the smallest id of a name and phone can be the answer, so a busy phone adds one row.
    others = _phones(records.where(F.col("name").isNotNull()), "labname", "name", "personid")
    others = others.groupBy("labname", "name", "phone").agg(F.min("personid").alias("personid"))
    shared = mine.join(others, ["labname", "name", "phone"]).select("labname", "patientid", "personid")
    return own.unionByName(shared).groupBy("labname", "patientid").agg(F.min("personid").alias("minpersonid"))


def attach_nameless_records(records: DataFrame) -> DataFrame:
    """Per (labname, pid): if its named records are one person, every record of the pid joins
    that person; if none is named, all take the smallest person id; else nothing changes."""
    groups = (
        records.where(F.col("pid").isNotNull())
        .groupBy("labname", "pid")
        .agg(
            F.count_distinct(F.when(F.col("name").isNotNull(), F.col("personid"))).alias("_named_persons"),
            F.min(F.when(F.col("name").isNotNull(), F.col("personid"))).alias("_named_min"),
            F.count(F.col("name")).alias("_named_rows"),
            F.min("personid").alias("_min"),
        )
        .select(
            "labname", "pid",
            F.when(F.col("_named_persons") == 1, F.col("_named_min"))
            .when(F.col("_named_rows") == 0, F.col("_min"))
            .alias("_target"),
        )
    )
    return records.join(groups, ["labname", "pid"], "left").withColumn(
        "newpersonid", F.coalesce(F.col("_target"), F.col("personid"))
    ).drop("_target")


IMPUTE_FALLBACK_DAYS = 180
_DAY = 86_400_000_000


def _nearest_donors(recipients: DataFrame, donors: DataFrame, keys: list[str], via: int) -> DataFrame:
    """For each recipient the donor of its key with the fewest whole days between them, then the smallest id.

    Running extremes over each key's sorted times give the fewest days; only donors on the days
    that far away are then looked at. Without two dates to compare, the smallest id counts.
    """
    donors = donors.groupBy(*keys, "donorid", "time").agg(F.min(F.struct("birthyear", "gender")).alias("values"))
    asked = recipients.select(*keys, "time", "groupkey")
    known = [F.col(k).isNotNull() for k in keys]
    for condition in known:
        donors, asked = donors.where(condition), asked.where(condition)

    events = asked.where("time IS NOT NULL").withColumn("donated", F.lit(None).cast("long")).unionByName(
        donors.where("time IS NOT NULL").select(*keys, "time", F.lit(None).cast("string").alias("groupkey"), F.col("time").alias("donated")).distinct()
    )
    ordered = Window.partitionBy(*keys).orderBy("time")
    before = F.max("donated").over(ordered.rangeBetween(Window.unboundedPreceding, 0))
    after = F.min("donated").over(ordered.rangeBetween(0, Window.unboundedFollowing))
    least = events.withColumn("days", F.floor(F.least(F.col("time") - before, after - F.col("time")) / _DAY)).where("groupkey IS NOT NULL")

    day = F.floor(F.col("time") / _DAY)
    reached = F.array_distinct(F.array(day - F.col("days") - 1, day - F.col("days"), day + F.col("days"), day + F.col("days") + 1))
    near = least.where("days IS NOT NULL").select(*keys, "groupkey", "days", F.col("time").alias("asked"), F.explode(reached).alias("day"))
    near = near.join(donors.withColumn("day", day), [*keys, "day"]).where(F.floor(F.abs(F.col("time") - F.col("asked")) / _DAY) == F.col("days"))
    found = near.groupBy("groupkey", "days").agg(F.min(F.struct("donorid", "values")).alias("donor"))

    undated = F.min(F.when(F.col("time").isNull(), F.struct("donorid", "values"))).alias("undated")
    any_donor = donors.groupBy(*keys).agg(undated, F.min(F.struct("donorid", "values")).alias("first"))
    others = least.where("days IS NULL").select(*keys, "time", "groupkey").unionByName(asked.where("time IS NULL")).join(any_donor, keys)
    others = others.select("groupkey", F.lit(None).cast("long").alias("days"), F.when(F.col("time").isNull(), F.col("first")).otherwise(F.col("undated")).alias("donor"))
    return found.unionByName(others).where("donor IS NOT NULL").withColumn("via", F.lit(via))


def impute_demographics(records: DataFrame, fallback_days: int = IMPUTE_FALLBACK_DAYS) -> DataFrame:
    """Fills birth year and gender of named records lacking both from the nearest-in-time donor.

    Donors share (pid, name) or (mobileid, name) and know a birth year or gender; the
    fewest days between joining dates wins, then a phone donor, then the smaller person id.
    Without such a donor, a same-pid donor of any name within ``fallback_days`` is used.
    One row per recipient record (``groupkey`` identifies a record).
    """
    timed = records.withColumn("time", micros("joiningdate"))
    recipients = timed.where("name IS NOT NULL AND birthyear IS NULL AND gender IS NULL")
    donors = timed.where("birthyear IS NOT NULL OR gender IS NOT NULL").withColumnRenamed("personid", "donorid")
    order = [asc_nulls_last("days"), "via", "donor"]
    by_phone = _nearest_donors(recipients, donors, ["labname", "mobileid", "name"], 0)
    best = top1(by_phone.unionByName(_nearest_donors(recipients, donors, ["labname", "pid", "name"], 1)), ["groupkey"], order)
    fallback = _nearest_donors(recipients.join(best, "groupkey", "left_anti"), donors, ["labname", "pid"], 1)
    chosen = best.unionByName(fallback.where(F.col("days") <= fallback_days))
    return recipients.select("groupkey", "personid", "labname").join(chosen, "groupkey", "left").select(
        "personid", "labname", F.col("donor.values.birthyear").alias("birthyear"), F.col("donor.values.gender").alias("gender"), F.col("donor.donorid").alias("donorid")
    )


# ---------------------------------------------------------------- matching a batch against stored persons


def merge_records(records: DataFrame) -> DataFrame:
    """Records under the ids they reach by the exact passes and then by names within a small edit distance."""
    merged, _ = exact_merge(records, EXACT_KEYS, hops=4)
    people = undated(merged)
    pairs = match_by_edit_distance(candidate_pairs(blocking_keys(people), people)).where("matched")
    mapping = propagate_min_id(pairs.select(F.col("a_personid").alias("src"), F.col("b_personid").alias("dst")), hops=6)
    return relabel(merged, mapping)


def drop_shared_keys(records: DataFrame, index: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Stored records without the match keys of identifiers that have since turned out to be shared."""
    on = (F.col("b.kind") == F.col("i.kind")) & (F.col("b.identifier") == F.col("i.value")) & (F.col("b.labname") == F.col("i.labname"))
    listed = checkpoint(blacklist.alias("b").join(index.alias("i"), on).select("i.kind", "i.labname", "i.id"), "shared-ids")
    for key, kind in (("pid", "patientid"), ("mobileid", "mobile"), ("alternatemobileid", "mobile")):
        ids = listed.where(F.col("kind") == kind).select("labname", F.col("id").alias(key), F.lit(True).alias("_listed"))
        records = records.join(ids, ["labname", key], "left").withColumn(key, F.when(F.col("_listed").isNull(), F.col(key))).drop("_listed")
    return records


def retired_by_batch(batch: DataFrame, history: DataFrame, merge: Callable[[DataFrame], DataFrame] = merge_records) -> DataFrame:
    """Person ids that new records retire, with their successors: ``src, dst``.

    ``history`` holds stored records under their stored ids, ``batch`` new ones under initial
    ids. Only stored records that share a match key with the batch are matched again, by ``merge``,
    which sees what people are matched by and no other column.
    """
    columns = ["labname", *PAIR_SIDE, *EXACT_KEYS]
    related = pull_related_history(batch.select(*columns), history.select(*columns)).withColumn("_start", F.col("personid"))
    merged = merge(checkpoint(related, "related-records"))
    return checkpoint(merged.where("_start != personid").select(F.col("_start").alias("src"), F.col("personid").alias("dst")).distinct(), "retired-ids")


def match_new_batch(batch: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All records under their persons once the batch is in, with ``from_history``; and the retired ids.

    A stored id that the batch retires gives way on every stored record, related or not, so the
    records of one stored person stay together.
    """
    retired = retired_by_batch(batch, history)
    records = batch.withColumn("from_history", F.lit(False)).unionByName(history.withColumn("from_history", F.lit(True)))
    return relabel(records, retired), retired


def update_fingerprint_map(previous: DataFrame | None, mappings: DataFrame) -> DataFrame:
    """Per (patientid, patienthash, labname): the greatest local id and smallest person id over old and new maps."""
    allm = mappings if previous is None else previous.select(*mappings.columns).unionByName(mappings)
    return allm.groupBy("patientid", "patienthash", "labname").agg(
        F.max("localid").alias("localid"), F.min("remoteid").alias("remoteid")
    )


def profile_identifier_owners(history: DataFrame, batch: DataFrame) -> DataFrame:
    """For identifiers of a batch, how many stored persons use each under each name, and the smallest.

    Kinds: 'pid' and 'mobile' (either phone column). Only names longer than 2 letters count.
    """
    def ids(df, *extra):
        pid = df.where(F.col("pid").isNotNull()).select(F.lit("pid").alias("kind"), F.col("pid").alias("identifier"), "labname", *extra)
        ph = _phones(df, "labname", *extra).select(F.lit("mobile").alias("kind"), F.col("phone").alias("identifier"), "labname", *extra)
        return pid.unionByName(ph)

    wanted = ids(batch).distinct()
    stored = ids(history.where(F.length("name") > 2), "name", "personid")
    return (
        stored.join(wanted, ["kind", "identifier", "labname"], "left_semi")
        .groupBy("kind", "identifier", "labname", "name")
        .agg(F.count_distinct("personid").alias("persons"), F.min("personid").alias("minpersonid"))
    )

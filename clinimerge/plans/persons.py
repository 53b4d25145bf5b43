"""Stored persons: the registrations of a batch are matched against related stored records only.

Kept between loads, each extended by the batch:

* ``identifier_index``: surrogate ids of identifiers and fingerprints; an id once given never changes;
* ``person_records``: deduplicated registrations with their match keys and person;
* ``encounter_persons``: every person that an encounter's registrations belong to;
* ``persons``: the smallest of them, the lookup that facts use;
* ``redirects``: retired person ids with their successors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinimerge.operators import dimensions, fuzzy, identity, master
from clinimerge.operators.common import checkpoint

ENCOUNTER_KEYS = ("labname", "patientid", "encounterid")
RECORD_COLUMNS = (
    "groupkey", "personid", "fingerprintid", "labname", "patientid", "patienthash", "name", "mobile", "alternatemobile", "email", "birthyear", "gender",
    "joiningdate", "pid", "mobileid", "alternatemobileid",
)


def under_known_persons(records: DataFrame, stored: DataFrame) -> DataFrame:
    """New records whose fingerprint is stored start as that fingerprint's person."""
    known = stored.join(records.select("fingerprintid").distinct(), "fingerprintid", "left_semi")
    known = known.groupBy("fingerprintid").agg(F.min("personid").alias("_known"))
    return records.join(known, "fingerprintid", "left").withColumn("personid", F.coalesce("_known", "personid")).select(*RECORD_COLUMNS)


def match_persons(tables, cleansed: DataFrame, shared: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The persons of all encounters once the batch is in, and the encounters whose person changed.

    ``cleansed`` holds the batch's registrations, ``shared`` the identifiers that identify nobody.
    Registrations that are stored already take no part, so a repeated load matches nothing again.
    """
    index = tables.write("identifier_index", dimensions.extend_identifier_index(tables.read("identifier_index"), dimensions.identifier_pairs(cleansed)))
    came = identity.match_records(cleansed, index, shared, ids_from_index=True).withColumn("fingerprintid", F.col("personid"))
    came = checkpoint(came.select(*RECORD_COLUMNS), "batch-records")
    stored = tables.read("person_records")
    stored = came.limit(0) if stored is None else identity.drop_shared_keys(stored, index, shared)
    new = checkpoint(under_known_persons(came.join(stored.select("groupkey"), "groupkey", "left_anti"), stored), "new-records")
    retired = identity.retired_by_batch(new, stored, merge=lambda related: fuzzy.resolve_identities(related)[0])
    records = tables.write("person_records", identity.relabel(stored.unionByName(new), retired).select(*RECORD_COLUMNS))

    good = cleansed.where("NOT baddata AND patientid IS NOT NULL").select(*ENCOUNTER_KEYS, "groupkey").distinct()
    found = good.join(records.select("groupkey", "personid"), "groupkey").select(*ENCOUNTER_KEYS, "personid")
    earlier = tables.read("encounter_persons")
    found = found if earlier is None else found.unionByName(identity.relabel(earlier, retired))
    before = tables.read("persons")
    persons = tables.write("encounter_persons", found.distinct()).groupBy(*ENCOUNTER_KEYS).agg(F.min("personid").alias("personid"))
    persons = tables.write("persons", persons)

    published = came.select("personid").limit(0) if before is None else before.select("personid")
    redirects = master.extend_redirects(tables.read("redirects"), master.build_redirects([retired], published))
    alive = persons.select(F.col("personid").alias("src")).distinct()
    tables.write("redirects", redirects.join(alive, "src", "left_anti"))
    if before is None:
        return persons, None
    old = before.select(*ENCOUNTER_KEYS, F.col("personid").alias("_old"))
    return persons, checkpoint(persons.join(old, list(ENCOUNTER_KEYS)).where("personid != _old").drop("_old"), "moved-encounters")

"""Patient identity resolution and clinical-lab analytics on Spark.

The package is a library of DataFrame -> DataFrame operators:

* ``functions`` - column expressions (name, phone and e-mail cleaning, fingerprints, ...)
* ``sources``   - readers for the landing feeds, master files and extraction marks
* ``sinks``     - writers: versioned tables, batch archives, keyed upserts
* ``operators`` - table-level operators (cleansing, dimensions, identity, facts, marts, checks)
* ``plans``     - end-to-end jobs that read the feed tables from a folder and run the operators
* ``streaming`` - Structured Streaming variants of the cleansing and upsert jobs
"""

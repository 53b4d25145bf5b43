"""Column rules that clean registration fields: names, phones, e-mail, gender, birth year, address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinimerge.functions.text import col_, is_blank, strip_ws

# Honorific titles removed from the start of a word in patient names.
TITLES = ("doctor", "dr", "er", "mast", "master", "md", "miss", "mohd", "mr", "mrs", "ms", "mst", "prof", "shri", "smt", "sri")

# Salutation prefixes that mark an infant registered under a parent's name.
INFANT_SALUTATIONS = ("baby", "b/o")


def _titles_pattern(follow: str, titles=TITLES) -> str:
    return r"\b(" + "|".join(titles) + ")" + follow


def clean_name(name, salutation=None, titles=TITLES) -> Column:
    """Cleaned person name, or NULL when nothing is left.

    The infant salutation is moved in front of the name; titles, dots, bracketed text and
    non-letters are removed; whitespace runs collapse to one space.
    """
    x = F.lower(col_(name))
    if salutation is not None:
        sal = F.lower(col_(salutation))
        infant = sal.startswith(INFANT_SALUTATIONS[0]) | sal.startswith(INFANT_SALUTATIONS[1])
        named_infant = x.startswith("baby ") | x.startswith("b/o")
        x = F.when(infant & ~named_infant, F.concat(sal, F.lit(" "), x)).otherwise(x)
    x = F.regexp_replace(x, _titles_pattern(r"[.|\s]+", titles), "")
    x = F.regexp_replace(x, r"\.", " ")
    x = F.regexp_replace(x, r"\([^)]*\)|\[[^\]]*\]|\{[^}]*\}", "")
    x = F.regexp_replace(x, r"[^a-zA-Z\s]", "")
    x = F.regexp_replace(x, r"\s+", " ")
    x = F.regexp_replace(x, _titles_pattern(r"\s+", titles), "")
    x = F.trim(x)
    return F.when(x != "", x)


# Phone rules: a ten-digit national number starting 6-9, after dropping the country code 91.
COUNTRY_CODE = "91"
NATIONAL_LENGTH = 10
VALID_PHONE = r"^[6-9][0-9]{9}$"


def _prefix_pattern(cc: str) -> str:
    return r"^(\+" + cc + r"[\s-]*|" + cc + r"[\s-]+|0+)"


def _phone_cases(v: Column, cc: str, n: int) -> Column:
    no_prefix = F.regexp_replace(v, _prefix_pattern(cc), "")
    digits_no_prefix = F.regexp_replace(F.regexp_replace(v, r"[^0-9]", ""), _prefix_pattern(cc), "")
    full = n + len(cc)
    return (
        F.when((F.length(v) == full) & v.startswith(cc), F.substring(v, len(cc) + 1, n))
        .when(F.length(no_prefix) == n, no_prefix)
        .when(F.length(digits_no_prefix) == n, digits_no_prefix)
    )


def phone_candidate(raw, cc: str = COUNTRY_CODE, n: int = NATIONAL_LENGTH) -> Column:
    """The national number a raw phone field reduces to, before the validity test.

    A field of 12 or more characters that no rule reduces is read up to its first
    '/', ',' or ';', so the first of several joined numbers is used.
    """
    v = col_(raw)
    first_part = F.regexp_extract(v, r"^[^/,;]*", 0)
    return F.coalesce(
        _phone_cases(v, cc, n),
        F.when(F.length(v) >= n + len(cc), _phone_cases(first_part, cc, n)),
    )


def valid_phone(raw, cc: str = COUNTRY_CODE, n: int = NATIONAL_LENGTH, pattern: str = VALID_PHONE) -> Column:
    """Cleaned phone number, NULL unless it is a valid national mobile number."""
    cand = phone_candidate(raw, cc, n)
    return F.when(cand.rlike(pattern), cand)


EMAIL_PATTERN = r"^[a-z0-9_-]+(\.[a-z0-9_-]+)*@([a-z0-9-]+\.)+[a-z]{2,4}$"


def clean_email(raw) -> Column:
    """Whitespace, 'mailto:' and colons removed; NULL unless a well-formed lower-case address."""
    v = F.regexp_replace(col_(raw), r"\s", "")
    v = F.replace(v, F.lit("mailto:"), F.lit(""))
    v = F.replace(v, F.lit(":"), F.lit(""))
    return F.when(v.rlike(EMAIL_PATTERN), v)


def clean_gender(raw) -> Column:
    g = F.lower(strip_ws(col_(raw)))
    return F.when(g == "f", "female").when(g == "m", "male").when(g.isNotNull(), "others")


def birth_year(dob) -> Column:
    return F.year(col_(dob)).cast("bigint")


def birth_date(dob) -> Column:
    return F.to_date(col_(dob))


def join_address(*parts) -> Column:
    """Non-blank address lines joined by ' || ', NULL when all are blank."""
    joined = F.concat_ws(" || ", *[F.when(~is_blank(p), col_(p)) for p in parts])
    return F.when(joined != "", joined)


# ---------------------------------------------------------------- staged forms
#
# The column rules above repeat sub-expressions (``CASE WHEN x THEN x``). Inside one
# projection that makes the generated code large, so the DataFrame forms below compute
# each intermediate once as a column of its own and refer to it by name afterwards.


def _stage(df: DataFrame, **cols: Column) -> DataFrame:
    return df.select("*", *[c.alias(k) for k, c in cols.items()])


def add_clean_name(df: DataFrame, name: str = "name", salutation: str | None = "salutation", out: str = "name_clean") -> DataFrame:
    raw = "_" + out + "_raw"
    df = _stage(df, **{raw: F.trim(_name_chain(name, salutation))})
    return df.withColumn(out, F.when(F.col(raw) != "", F.col(raw))).drop(raw)


def _name_chain(name, salutation, titles=TITLES) -> Column:
    x = F.lower(col_(name))
    if salutation is not None:
        sal = F.lower(col_(salutation))
        infant = sal.startswith(INFANT_SALUTATIONS[0]) | sal.startswith(INFANT_SALUTATIONS[1])
        named_infant = x.startswith("baby ") | x.startswith("b/o")
        x = F.when(infant & ~named_infant, F.concat(sal, F.lit(" "), x)).otherwise(x)
    x = F.regexp_replace(x, _titles_pattern(r"[.|\s]+", titles), "")
    x = F.regexp_replace(x, r"\.", " ")
    x = F.regexp_replace(x, r"\([^)]*\)|\[[^\]]*\]|\{[^}]*\}", "")
    x = F.regexp_replace(x, r"[^a-zA-Z\s]", "")
    x = F.regexp_replace(x, r"\s+", " ")
    return F.regexp_replace(x, _titles_pattern(r"\s+", titles), "")


def add_valid_phone(df: DataFrame, raw: str, out: str, cc: str = COUNTRY_CODE, n: int = NATIONAL_LENGTH, pattern: str = VALID_PHONE) -> DataFrame:
    t = "_" + out
    v, p = F.col(raw), F.col(t + "_part")
    df = _stage(df, **{t + "_part": F.regexp_extract(v, r"^[^/,;]*", 0)})
    stage2 = {}
    for src, tag in ((raw, "v"), (t + "_part", "p")):
        c = F.col(src)
        stage2[f"{t}_{tag}np"] = F.regexp_replace(c, _prefix_pattern(cc), "")
        stage2[f"{t}_{tag}dnp"] = F.regexp_replace(F.regexp_replace(c, r"[^0-9]", ""), _prefix_pattern(cc), "")
    df = _stage(df, **stage2)
    full = n + len(cc)

    def cases(c, tag):
        np_, dnp = F.col(f"{t}_{tag}np"), F.col(f"{t}_{tag}dnp")
        return (
            F.when((F.length(c) == full) & c.startswith(cc), F.substring(c, len(cc) + 1, n))
            .when(F.length(np_) == n, np_)
            .when(F.length(dnp) == n, dnp)
        )

    df = _stage(df, **{t + "_cand": F.coalesce(cases(v, "v"), F.when(F.length(v) >= full, cases(p, "p")))})
    cand = F.col(t + "_cand")
    df = df.withColumn(out, F.when(cand.rlike(pattern), cand))
    return df.drop(*[c for c in df.columns if c.startswith(t + "_")])


def add_clean_email(df: DataFrame, raw: str = "email", out: str = "email_clean") -> DataFrame:
    t = "_" + out + "_raw"
    v = F.regexp_replace(F.col(raw), r"\s", "")
    v = F.replace(F.replace(v, F.lit("mailto:"), F.lit("")), F.lit(":"), F.lit(""))
    df = _stage(df, **{t: v})
    return df.withColumn(out, F.when(F.col(t).rlike(EMAIL_PATTERN), F.col(t))).drop(t)


def add_clean_gender(df: DataFrame, raw: str = "gender", out: str = "gender_clean") -> DataFrame:
    t = "_" + out + "_raw"
    df = _stage(df, **{t: F.lower(strip_ws(F.col(raw)))})
    g = F.col(t)
    return df.withColumn(out, F.when(g == "f", "female").when(g == "m", "male").when(g.isNotNull(), "others")).drop(t)

"""Jobs over bill lines and invoice positions: conformance, package allocation, cleansing,
catalogs and volume counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinimerge.functions import quality as Q
from clinimerge.operators import cleanse, conform, dimensions, facts
from clinimerge.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bill_lines")


def _invoices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def flag_bad_bill_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Q.with_bad_rows(_lines(spark, folder), Q.BILL_FLAGS, Q.BILL_REQUIRED).select(
        "encounterid", "bookingid", "testid", "labname", "baddata", "badreasons"
    )


def allocate_package_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.allocate_package_amounts(_lines(spark, folder), as_set=True).select(
        "labname", "bookingid", "packageid", "testid", "linetype", "grossamount", "discount", "netamount", "tax",
        "ignoreitemamount",
    )


def cleanse_bill_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleanse.cleanse_bill_lines(_lines(spark, folder))


def centre_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return facts.centre_daily_revenue(_lines(spark, folder))


def tests_booked_together(spark: SparkSession, folder: str) -> DataFrame:
    return facts.tests_booked_together(read_table(spark, folder, "bill_lines"))


def reconcile_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings whose invoice is missing or differs from what was billed, and those that agree."""
    return facts.reconcile_invoices(_lines(spark, folder), _invoices(spark, folder))


def booking_net_totals(spark: SparkSession, folder: str) -> DataFrame:
    return facts.booking_net_totals(cleanse.allocate_package_amounts(_lines(spark, folder), as_set=True))


def earliest_bill_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints are those of the cleansed lines, where a package member's amount is 0."""
    allocated = F.when(F.col("packageid").isNull(), F.col("netamount")).otherwise(F.lit(0.0))
    lines = _lines(spark, folder).withColumn("netamount", allocated)
    return facts.earliest_versions(cleanse.with_bookinghash(lines)).select(
        "bookinghash", "labname", "bookingid", "testid", "insertedon"
    )


def flag_orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    regs = read_table(spark, folder, "registrations")
    return conform.flag_orphans(_lines(spark, folder), regs).select(
        "labname", "encounterid", "bookingid", "testid", "orphan"
    )


def join_invoice_product_codes(spark: SparkSession, folder: str) -> DataFrame:
    return conform.join_invoice_product_codes(_lines(spark, folder), _invoices(spark, folder)).select(
        "labname", "bookingid", "testid", "parentproductcode", "inv_itemrow", "inv_productcode", "list_amount"
    )


def derive_line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return conform.derive_line_amounts(_invoices(spark, folder)).select(
        "labname", "bookingid", "itemrow", "productcode", "gross", "discount", "net"
    )


def resolve_referrer(spark: SparkSession, folder: str) -> DataFrame:
    return conform.resolve_referrer(_invoices(spark, folder))


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    return conform.decode_codes(_lines(spark, folder)).select(
        "labname", "bookingid", "testid", "channelid", "channel_label", "billstatusid", "billstatus_label"
    )


def conform_bill_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Bill lines with their invoice position, derived amounts, referrer, labels and orphan flag."""
    return conform.conform_bill_lines(
        _lines(spark, folder), _invoices(spark, folder), read_table(spark, folder, "registrations")
    ).select(
        "labname", "bookingid", "encounterid", "patientid", "testid", "productcode", "parentproductcode",
        "packageid", "inpackage", "inv_itemrow", "inv_productcode", "inv_gross", "inv_discount", "inv_net",
        "referrer_id", "referrer_name", "channelid", "channel_label", "billstatusid", "billstatus_label", "orphan",
    )


def extend_centres(spark: SparkSession, folder: str) -> DataFrame:
    feeds = [read_table(spark, folder, t) for t in ("registrations", "bill_lines", "lab_results")]
    return dimensions.extend_centres(None, *feeds)


def extend_referrers(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.extend_referrers(None, _lines(spark, folder))


def extend_item_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.extend_item_catalog(None, _lines(spark, folder))


def item_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    return facts.item_name_groups(dimensions.extend_item_catalog(None, _lines(spark, folder)))


def bill_headers(spark: SparkSession, folder: str) -> DataFrame:
    return facts.bill_headers(_lines(spark, folder))


def daily_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.daily_distinct_counts(_lines(spark, folder))


def approx_daily_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return facts.daily_distinct_counts(_lines(spark, folder), approximate=True)


# Reference SQL (DuckDB dialect, tables as views under their own names) stating what some
# of the jobs above return; the tests compare each job with its statement.

DAILY_DISTINCT_COUNTS_SQL = """
select labname, cast(bookingdate as date) as day, count(distinct patientid) as patients,
       count(distinct bookingid) as bookings, count(*) as lines
from bill_lines where bookingdate is not null group by 1, 2
"""

GOOD_BILL_LINE_PREDICATE = """
    coalesce(srcbaddata, true) = false and coalesce(srcbaddata1, true) = false and coalesce(srcbaddata2, true) = false
    and bookingid is not null and not regexp_matches(bookingid, '^\\s*$')
    and patientid is not null and not regexp_matches(patientid, '^\\s*$')
    and bookingdate is not null and testid is not null and not regexp_matches(testid, '^\\s*$')
"""

BILL_HEADERS_SQL = f"""
select distinct labname, patientid, encounterid, bookingid, bookingdate, centreid, referalid, channelid
from bill_lines where {GOOD_BILL_LINE_PREDICATE}
"""

FLAG_ORPHAN_LINES_SQL = """
select b.labname, b.encounterid, b.bookingid, b.testid,
       not exists (select 1 from registrations r where r.labname = b.labname and r.encounterid = b.encounterid) as orphan
from bill_lines b
"""

DERIVE_LINE_AMOUNTS_SQL = """
select labname, bookingid, itemrow, productcode, list_amount + tax_amount as gross,
  case when coalesce(override_amount, 0) > 0 then coalesce(list_amount, 0) - coalesce(override_amount, 0)
       when coalesce(list_amount, 0) >= coalesce(billed_amount, 0) then coalesce(list_amount, 0) - coalesce(billed_amount, 0)
       else -coalesce(adjustment_amount, 0) end as discount,
  case when coalesce(override_amount, 0) > 0 then coalesce(override_amount, 0)
       when coalesce(list_amount, 0) >= coalesce(billed_amount, 0) then coalesce(billed_amount, 0)
       else coalesce(list_amount, 0) + coalesce(adjustment_amount, 0) + coalesce(tax_amount, 0) end as net
from invoice_lines
"""

DECODE_CODES_SQL = """
select labname, bookingid, testid, channelid,
  case lower(channelid) when 'h' then 'corp. health check up' when 'a' then 'courier' when 'g' then 'general practitioner'
    when 'i' then 'international' when 'r' then 'corp. walk-in' when 'o' then 'on-site camp ' when 'p' then 'digital'
    when 'w' then 'walk-in' when 'v' then 'cc home visit' when 'm' then 'home visit' end as channel_label,
  billstatusid,
  case lower(billstatusid) when 'a' then 'add on test' when 'r' then 'repeat' when 't' then 'tnp'
    when 'c' then 'cancelled' when 'f' then 'free test' end as billstatus_label
from bill_lines
"""

RECONCILE_INVOICES_SQL = f"""
with good as (select *, cast(bookingdate as date) as day from bill_lines where {GOOD_BILL_LINE_PREDICATE}),
packages as (
  select labname, bookingid, netamount from (
    select *, row_number() over (partition by labname, bookingid, packageid
      order by bookingdate desc nulls last, netamount desc nulls last, testid asc nulls last, centreid asc nulls last) as rn
    from good where packageid is not null) where rn = 1),
singles as (select distinct labname, bookingid, encounterid, patientid, day, testid, netamount from good where packageid is null),
billed as (
  select labname, bookingid, sum(coalesce(cast(netamount as decimal(28, 2)), 0)) as billed
  from (select * from packages union all select labname, bookingid, netamount from singles) group by 1, 2),
positions as (select distinct * exclude (insertedon) from invoice_lines),
amounts as ({DERIVE_LINE_AMOUNTS_SQL.replace("from invoice_lines", "from positions")}),
invoiced as (select labname, bookingid, sum(coalesce(cast(net as decimal(28, 2)), 0)) as invoiced from amounts group by 1, 2)
select labname, bookingid, billed, invoiced, invoiced - billed as difference,
  case when invoiced is null then 'no invoice' when billed is null then 'no bill'
       when invoiced = billed then 'equal' else 'different' end as status
from billed full join invoiced using (labname, bookingid)
"""

JOIN_INVOICE_PRODUCT_CODES_SQL = """
with inv as (
  select *, case when regexp_full_match(productcode, '[0-9]+')
                 then case when ltrim(productcode, '0') = '' then '0' else ltrim(productcode, '0') end
                 else productcode end as k
  from invoice_lines)
select b.labname, b.bookingid, b.testid, b.parentproductcode, i.itemrow as inv_itemrow, i.productcode as inv_productcode,
       i.list_amount
from bill_lines b left join inv i
  on i.labname = b.labname and i.bookingid = b.bookingid and i.k = b.parentproductcode
"""

BOOKING_NET_TOTALS_SQL = """
with s as (select distinct * from bill_lines),
chosen as (
  select labname, bookingid, netamount from (
    select *, row_number() over (partition by labname, bookingid, packageid
      order by case when srcbaddata = false then 0 else 1 end, bookingdate desc nulls last,
               netamount desc nulls last, testid asc nulls last) as rn
    from s where packageid is not null) where rn = 1),
counted as (
  select labname, bookingid, netamount from s where packageid is null
  union all select labname, bookingid, netamount from chosen)
select labname, bookingid, cast(sum(cast(netamount as decimal(38, 2))) as decimal(38, 2)) as net
from counted where bookingid is not null group by 1, 2
"""

EARLIEST_BILL_VERSIONS_SQL = """
with h as (
  select *, sha256(concat_ws('|', coalesce(labname, ''), coalesce(bookingid, ''), coalesce(encounterid, ''),
      coalesce(patientid, ''), coalesce(strftime(bookingdate, '%Y-%m-%d'), ''), coalesce(testid, ''),
      coalesce(cast(case when packageid is null then netamount else 0.0 end as varchar), ''))) as bookinghash
  from bill_lines)
select bookinghash, labname, bookingid, testid, insertedon from h
where insertedon = (select min(insertedon) from h h2 where h2.bookinghash = h.bookinghash)
"""

FLAG_BAD_BILL_LINES_SQL = """
with f as (
  select encounterid, bookingid, testid, labname,
    nullif(concat_ws(' || ',
      case when coalesce(srcbaddata, true) then 'srcbaddata' end,
      case when coalesce(srcbaddata1, true) then 'srcbaddata1' end,
      case when coalesce(srcbaddata2, true) then 'srcbaddata2' end,
      case when bookingid is null or regexp_matches(bookingid, '^\\s*$') then 'bookingid does not exist' end,
      case when patientid is null or regexp_matches(patientid, '^\\s*$') then 'patientid does not exist' end,
      case when bookingdate is null then 'bookingdate does not exist' end,
      case when testid is null or regexp_matches(testid, '^\\s*$') then 'testid does not exist' end), '') as badreasons
  from bill_lines)
select encounterid, bookingid, testid, labname, badreasons is not null as baddata, badreasons from f
"""

ALLOCATE_PACKAGE_AMOUNTS_SQL = """
with s as (select distinct * from bill_lines),
chosen as (
  select * from (
    select *, row_number() over (partition by labname, bookingid, packageid
      order by case when srcbaddata = false then 0 else 1 end, bookingdate desc nulls last,
               netamount desc nulls last, testid asc nulls last, grossamount desc nulls last,
               discount desc nulls last, tax desc nulls last, encounterid asc nulls last, patientid asc nulls last,
               insertedon desc nulls last) as rn
    from s where packageid is not null) where rn = 1)
select labname, bookingid, packageid, testid,
  case when packageid is null then 'test' else 'member' end as linetype,
  case when packageid is null then grossamount else 0.0 end as grossamount,
  case when packageid is null then discount else 0.0 end as discount,
  case when packageid is null then netamount else 0.0 end as netamount,
  case when packageid is null then tax else 0.0 end as tax,
  packageid is not null as ignoreitemamount
from s
union all
select labname, bookingid, packageid, packagename as testid, 'package' as linetype, grossamount, discount, netamount, tax,
  false as ignoreitemamount
from chosen
"""

RESOLVE_REFERRER_SQL = """
with d as (
  select distinct labname, bookingid, itemrow, partnerid, partner_name1, partner_name2, order_referrer_text from invoice_lines),
r as (
  select *, row_number() over (partition by labname, bookingid
    order by try_cast(itemrow as bigint) asc nulls last, partnerid asc nulls last, partner_name1 asc nulls last,
             partner_name2 asc nulls last, order_referrer_text asc nulls last, itemrow asc nulls last) as rn
  from d)
select labname, bookingid,
  case when partnerid = 'p0000000' then null else partnerid end as referrer_id,
  case when partnerid = 'p0000000' then order_referrer_text
       when partner_name1 = partner_name2 then partner_name1
       else nullif(concat_ws(' ', partner_name1, partner_name2), '') end as referrer_name
from r where rn = 1
"""

EXTEND_CENTRES_SQL = """
with u as (
  select labname, centreid, centrename, centrecode from registrations
  union all select labname, centreid, centrename, centrecode from bill_lines
  union all select labname, centreid, centrename, centrecode from lab_results),
h as (
  select sha256(concat_ws('|', coalesce(labname, ''), coalesce(centreid, ''), coalesce(centrename, ''),
      coalesce(centrecode, ''))) as centrehash, labname, centreid, centrename, centrecode
  from u where centreid is not null),
g as (
  select centrehash, min(labname) as labname, min(centreid) as centreid, min(centrename) as centrename,
         min(centrecode) as centrecode
  from h group by centrehash)
select row_number() over (order by centrehash) as id, centrehash, labname, centreid, centrename, centrecode from g
"""

EXTEND_REFERRERS_SQL = """
with h as (
  select sha256(concat_ws('|', coalesce(labname, ''), coalesce(referalid, ''), coalesce(coalesce(referalname, referal1), ''),
      coalesce(centreid, ''), 'ref')) as refhash, labname, referalid, coalesce(referalname, referal1) as name, centreid
  from bill_lines where referalid is not null or referalname is not null or referal1 is not null),
g as (
  select refhash, min(labname) as labname, min(referalid) as referalid, min(name) as name, min(centreid) as centreid
  from h group by refhash)
select row_number() over (order by refhash) as id, refhash, labname, referalid, name, centreid, 'ref' as entitytype from g
"""

EXTEND_ITEM_CATALOG_SQL = """
with h as (
  select sha256(concat_ws('|', coalesce(labname, ''), coalesce(testid, ''), coalesce(testname, ''),
      coalesce(regexp_replace(packagename, '[^a-zA-Z0-9-]', '', 'g'), ''))) as itemhash, *
  from bill_lines where testid is not null),
g as (
  select itemhash, min(labname) as labname, min(testid) as testid,
    translate(regexp_replace(min(testname), '\\s+', ' ', 'g'), ',{}', ';[]') as testname,
    max(packagename) as packagename,
    case when bool_or(packageid is not null) then 'package' else 'test' end as itemtype
  from h group by itemhash)
select row_number() over (order by itemhash) as id, itemhash, labname, testid, testname, packagename, itemtype from g
"""

ITEM_NAME_GROUPS_SQL = f"""
with c as ({EXTEND_ITEM_CATALOG_SQL})
select testname, max(id) as maxid, list_sort(list(distinct id)) as ids from c group by testname
"""

# Every bill line allocated for packages (repeats kept), with cleaned name, item type,
# line fingerprint and bad-row flags.
CLEANSED_BILL_LINES_CTES = """
chosen as (
  select * exclude (rn) from (
    select *, row_number() over (partition by labname, bookingid, packageid
      order by case when srcbaddata = false then 0 else 1 end, bookingdate desc nulls last,
               netamount desc nulls last, testid asc nulls last, grossamount desc nulls last,
               discount desc nulls last, tax desc nulls last, encounterid asc nulls last, patientid asc nulls last,
               insertedon desc nulls last) as rn
    from bill_lines where packageid is not null) z where rn = 1),
alloc as (
  select * replace (
      case when packageid is null then grossamount else 0.0 end as grossamount,
      case when packageid is null then discount else 0.0 end as discount,
      case when packageid is null then netamount else 0.0 end as netamount,
      case when packageid is null then tax else 0.0 end as tax),
    packageid is not null as ignoreitemamount
  from bill_lines
  union all by name
  select * replace (packagename as testid), false as ignoreitemamount from chosen),
cleansed_lines as (
  select *,
    translate(regexp_replace(testname, '\\s+', ' ', 'g'), ',{}', ';[]') as c_testname,
    case when packageid is not null then 'package' else 'test' end as itemtype,
    sha256(concat_ws('|', coalesce(labname, ''), coalesce(bookingid, ''), coalesce(encounterid, ''),
      coalesce(patientid, ''), coalesce(strftime(bookingdate, '%Y-%m-%d'), ''), coalesce(testid, ''),
      coalesce(cast(netamount as varchar), ''))) as bookinghash,
    nullif(concat_ws(' || ',
      case when coalesce(srcbaddata, true) then 'srcbaddata' end,
      case when coalesce(srcbaddata1, true) then 'srcbaddata1' end,
      case when coalesce(srcbaddata2, true) then 'srcbaddata2' end,
      case when bookingid is null or regexp_matches(bookingid, '^\\s*$') then 'bookingid does not exist' end,
      case when patientid is null or regexp_matches(patientid, '^\\s*$') then 'patientid does not exist' end,
      case when bookingdate is null then 'bookingdate does not exist' end,
      case when testid is null or regexp_matches(testid, '^\\s*$') then 'testid does not exist' end), '') as badreasons
  from alloc)"""

CLEANSE_BILL_LINES_SQL = f"""with {CLEANSED_BILL_LINES_CTES}
select bookingid, encounterid, patientid, labname, testid, c_testname as testname, packageid, itemtype, netamount,
  ignoreitemamount, bookinghash, badreasons is not null as baddata, badreasons
from cleansed_lines
"""

TESTS_BOOKED_TOGETHER_SQL = f"""
with good as (select labname, bookingid, packageid, testid from bill_lines where {GOOD_BILL_LINE_PREDICATE}),
single as (select distinct labname, bookingid, testid from good where packageid is null),
tests as (select labname, testid, count(*) as bookings from single group by all),
together as (
  select a.labname, a.testid as testa, b.testid as testb, count(*) as together
  from single a join single b on a.labname = b.labname and a.bookingid = b.bookingid and a.testid < b.testid group by all)
select t.labname, testa, testb, together, a.bookings, b.bookings,
  together * (select count(distinct bookingid) from single s where s.labname = t.labname) / (a.bookings * b.bookings),
  exists (select 1 from good p join good q on p.labname = q.labname and p.packageid = q.packageid
          where p.labname = t.labname and p.testid = testa and q.testid = testb)
from together t
join tests a on a.labname = t.labname and a.testid = testa
join tests b on b.labname = t.labname and b.testid = testb
"""

"""Giving: the gift ledger, donor profiles and the donor reports.

The ledger is the distinct union of valid direct gifts and valid soft
credits on (donor, date, amount, program). It has no gift id, so two
identical real gifts count once, and so does a self-credit equal to its gift.

Profiles come from the contact row alone: the address history and tags are
arrays inside each contact, so the latest address, the three flags and the
donor tier are plain projections with no shuffle. Per-donor sums and
"first gift" picks are aggregates that combine map-side, so a donor who
gives very often does not pile up in one task. The donor summary joins one
aggregated row per donor with one profile row per contact: both sides are
unique on ``vanid``.

The first-time and renewing donor reports read the whole gift history
(every status), as their weekly reports always have; the donor summary reads
only the ledger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supporter_analytics.functions.dates import between_times, ntz, to_datetime, week_start_time
from supporter_analytics.functions.rules import designation
from supporter_analytics.functions.text import proper_case
from supporter_analytics.operators.joins import rows_of
from supporter_analytics.operators.ranking import (
    count_value,
    earliest_per_key,
    first_by_priority,
    holds_value,
    latest_element,
)
from supporter_analytics.session import new_run_dir
from supporter_analytics.sources.sinks import write_report
from supporter_analytics.sources.tables import read_table

SETTLED = 6
THRESHOLD = 250
SUMMARY_AS_OF = datetime(2021, 9, 1)
# Every three months from December 2018 to September 2021.
HISTORY_DATES = [datetime(2018 + m // 12, m % 12 + 1, 1) for m in range(11, 45, 3)]
PROGRAMS = {"GALA": 74, "GALU": 73, "OFAC": 77}

# Activist codes that become yes-or-NULL flags: code name -> output column.
FLAG_CODES = {
    "FB Moderator": "moderator_status",
    "2021 Deep Listening": "dl_2021_status",
    "2020 Deep Canvasser": "dc_2020_status",
}

# Donor tiers, highest priority first; matched exactly.
TIERS = (
    "LC Current",
    "LC Honorary",
    "Ambassador Current",
    "Ambassador Honorary",
    "LC Past",
    "Ambassador Past",
    "General Donor",
)


# ---------------------------------------------------------------- ledger

def _valid(contributions: DataFrame, settled: int = SETTLED) -> DataFrame:
    return contributions.where((F.col("contributionstatusid") == settled) & F.col("datecanceled").isNull())


def _live_credits() -> Column:
    return F.filter(
        F.coalesce(F.col("soft_credits"), F.array()),
        lambda c: c.isNotNull() & c["datesuppressed"].isNull(),
    )


def valid_gifts(contributions: DataFrame, settled: int = SETTLED) -> DataFrame:
    """Settled gifts that were not cancelled; identical gifts under different ids all stay."""
    return _valid(contributions, settled).select(
        "contactscontributionid", "vanid", "datereceived", "amount", "financialprogramid"
    )


def valid_soft_credits(contributions: DataFrame, settled: int = SETTLED) -> DataFrame:
    """Live soft credits of valid gifts, carrying the gift's date and program."""
    return _valid(contributions, settled).select(
        "contactscontributionid", "datereceived", "financialprogramid",
        F.explode(_live_credits()).alias("c"),
    ).select(
        "contactscontributionid",
        F.col("c.attributedvanid").alias("attributedvanid"),
        F.col("c.amountattributed").alias("amountattributed"),
        "datereceived",
        "financialprogramid",
    )


def gift_ledger(contributions: DataFrame, settled: int = SETTLED) -> DataFrame:
    """Distinct union of valid gifts and valid soft credits on donor, date, amount, program.

    Read in one scan: each valid gift emits its own tuple and one per live
    credit; the distinct is a hash aggregate with map-side combining.
    """
    entries = F.concat(
        F.array(F.struct(
            F.col("vanid").alias("vanid"), F.col("datereceived").alias("datereceived"),
            F.col("amount").alias("amount"), F.col("financialprogramid").alias("financialprogramid"),
        )),
        F.transform(_live_credits(), lambda c: F.struct(
            c["attributedvanid"].alias("vanid"), F.col("datereceived").alias("datereceived"),
            c["amountattributed"].alias("amount"), F.col("financialprogramid").alias("financialprogramid"),
        )),
    )
    return _valid(contributions, settled).select(F.inline(entries)).distinct()


# ---------------------------------------------------------------- period sums

@dataclass(frozen=True)
class PeriodSum:
    """One summed column: gifts dated from ``start`` to ``end`` (inclusive,
    either open), of one program or of all (``program=None``)."""

    column: str
    start: datetime | None
    end: datetime | None
    program: int | None = None

    def counts(self, when: str = "datereceived") -> Column:
        cond = between_times(when, self.start, self.end)
        if self.program is not None:
            cond = cond & (F.col("financialprogramid") == self.program)
        return cond

    def expr(self, amount: str = "amount", when: str = "datereceived") -> Column:
        return F.sum(F.when(self.counts(when), F.col(amount))).alias(self.column)


def summary_periods(as_of: datetime | date | str = SUMMARY_AS_OF) -> list[PeriodSum]:
    """The summary's twelve sums.

    Period ends are midnight of December 31 (a later time that day is in no
    bucket); the first bucket has no lower bound and the current one runs to
    ``as_of``. 2019 has no OFAC column.
    """
    now = to_datetime(as_of)
    y2019 = (datetime(2019, 1, 1), datetime(2019, 12, 31))
    y2020 = (datetime(2020, 1, 1), datetime(2020, 12, 31))
    y2021 = (datetime(2021, 1, 1), now)
    p = PROGRAMS
    return [
        PeriodSum("amount_2017_and_2018_total", None, datetime(2018, 12, 31)),
        PeriodSum("amount_2019_GALA", *y2019, p["GALA"]),
        PeriodSum("amount_2019_GALU", *y2019, p["GALU"]),
        PeriodSum("amount_2019_TOTAL", *y2019),
        PeriodSum("amount_2020_GALA", *y2020, p["GALA"]),
        PeriodSum("amount_2020_GALU", *y2020, p["GALU"]),
        PeriodSum("amount_2020_OFAC", *y2020, p["OFAC"]),
        PeriodSum("amount_2020_TOTAL", *y2020),
        PeriodSum("amount_2021_GALA", *y2021, p["GALA"]),
        PeriodSum("amount_2021_GALU", *y2021, p["GALU"]),
        PeriodSum("amount_2021_OFAC", *y2021, p["OFAC"]),
        PeriodSum("amount_2021_TOTAL", *y2021),
    ]


# Sums tested against the threshold: the first bucket and each year's total.
THRESHOLD_COLUMNS = ("amount_2017_and_2018_total", "amount_2019_TOTAL", "amount_2020_TOTAL", "amount_2021_TOTAL")


def _donor_aggregates(ledger: DataFrame, periods: Sequence[PeriodSum]) -> DataFrame:
    return ledger.groupBy("vanid").agg(
        *[p.expr() for p in periods],
        F.max("datereceived").alias("most_recent_contrib"),
        F.count(F.lit(1)).alias("ledger_rows"),
    )


def donor_period_totals(ledger: DataFrame, as_of=SUMMARY_AS_OF,
                        periods: Sequence[PeriodSum] | None = None) -> DataFrame:
    """Per-donor sums by period and program, before any threshold."""
    periods = list(periods or summary_periods(as_of))
    return ledger.groupBy("vanid").agg(*[p.expr() for p in periods])


def donor_most_recent_gift(ledger: DataFrame) -> DataFrame:
    """Latest ledger gift date per donor, not capped at any date."""
    return ledger.groupBy("vanid").agg(F.max("datereceived").alias("most_recent_contrib"))


def meets_threshold(cols: Sequence[str], amount) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) >= F.lit(amount), F.lit(False))
    return cond


# ---------------------------------------------------------------- profiles

def contact_proper_names(contacts: DataFrame) -> DataFrame:
    return contacts.select("vanid", proper_case("firstname").alias("firstname"),
                           proper_case("lastname").alias("lastname"))


def donor_latest_address(contacts: DataFrame) -> DataFrame:
    """Each contact's most recently modified address; undated entries count as newest."""
    latest = latest_element(F.col("addresses"), "datemodified", undated_newest=True)
    return contacts.select("vanid", latest.alias("a")).where(F.col("a").isNotNull()).select(
        "vanid", "a.city", "a.state", "a.zip", "a.datemodified"
    )


def _flag(code: str) -> Column:
    return F.when(holds_value(F.col("activist_codes"), "activistcodename", code), F.lit("Y"))


def donor_code_flags(contacts: DataFrame, codes: dict[str, str] = FLAG_CODES) -> DataFrame:
    """Yes-or-NULL flags from exact activist-code names, for contacts holding any."""
    flags = [_flag(code).alias(col) for code, col in codes.items()]
    return contacts.select("vanid", *flags).where(
        F.coalesce(*[F.col(c) for c in codes.values()]).isNotNull()
    )


def donor_tier(contacts: DataFrame, tiers: Sequence[str] = TIERS) -> DataFrame:
    """The highest-priority tier held, for contacts holding one."""
    tier = first_by_priority(F.col("activist_codes"), "activistcodename", tiers)
    return contacts.select("vanid", tier.alias("donor_tier")).where(F.col("donor_tier").isNotNull())


def donor_profiles(contacts: DataFrame) -> DataFrame:
    """Everything the summary shows about a contact, one row per contact, no shuffle."""
    latest = latest_element(F.col("addresses"), "datemodified", undated_newest=True)
    codes = F.col("activist_codes")
    return contacts.select(
        "vanid",
        proper_case("firstname").alias("firstname"),
        proper_case("lastname").alias("lastname"),
        "organizationcontactofficialname",
        "organizationcontactcommonname",
        latest["city"].alias("city"),
        latest["state"].alias("state"),
        *[_flag(code).alias(col) for code, col in FLAG_CODES.items()],
        *[count_value(codes, "activistcodename", code).alias(f"_{col}_copies") for code, col in FLAG_CODES.items()],
        first_by_priority(codes, "activistcodename", TIERS).alias("donor_tier"),
    )


SUMMARY_COLUMNS = [
    "vanid", "firstname", "lastname", "organizationcontactofficialname", "organizationcontactcommonname",
    "city", "state", "most_recent_contrib", *FLAG_CODES.values(),
    *[p.column for p in summary_periods()], "donor_tier",
]


def _with_contacts(donors: DataFrame, contacts: DataFrame, describe: Callable[[DataFrame], DataFrame],
                   once: Column | None = None) -> DataFrame:
    """Add what ``describe`` tells about the contacts of a few chosen donors.

    The donors are stored first, so that the contacts can be cut down to
    theirs while they are read; the others are neither described nor shuffled.
    Where donors have several rows, ``once`` holds for one row of each. The
    contacts are then hashed, so that the donors' many rows need no sorting.
    """
    chosen = write_report(donors, new_run_dir(donors.sparkSession, "chosen_donors"))
    if once is None:
        return chosen.join(describe(rows_of(contacts, chosen, "vanid")), "vanid", "left")
    return chosen.join(describe(rows_of(contacts, chosen.where(once), "vanid")).hint("shuffle_hash"), "vanid", "left")


def _individuals(df: DataFrame) -> DataFrame:
    # A donor with no contact row passes the name test.
    return df.where(F.col("organizationcontactofficialname").isNull()
                    & F.col("organizationcontactcommonname").isNull())


def donor_summary(contributions: DataFrame, contacts: DataFrame, as_of=SUMMARY_AS_OF,
                  threshold=THRESHOLD) -> DataFrame:
    """Major individual donors: profile, flags, tier and true sums by period.

    One row per ledger donor whose first bucket or a yearly total reaches the
    threshold and whose contact (if any) has no organisation name.
    """
    periods = summary_periods(as_of)
    donors = _donor_aggregates(gift_ledger(contributions), periods).where(
        meets_threshold(THRESHOLD_COLUMNS, threshold)
    )
    joined = _with_contacts(donors, contacts, donor_profiles)
    return _individuals(joined).select(*SUMMARY_COLUMNS)


def donor_replays(ledger: DataFrame, dates: Sequence[datetime], threshold=THRESHOLD) -> DataFrame:
    """Sums by period of the donors who reach the threshold, for the ledger up to each of several dates.

    Gifts are added up for each donor, span between dates and set of columns
    they count in: one narrow sum each. Running totals over a donor's few spans
    then give the columns of all replays. The wide rows are never shuffled,
    sorted or held in a hash table.
    """
    dates = sorted(dates)
    periods = summary_periods(dates[-1])
    as_ofs = F.array(*[ntz(d) for d in dates])
    span = sum(((F.col("datereceived") > ntz(d)).cast("int") for d in dates), F.lit(0))
    columns = sum((F.when(p.counts(), 1 << i).otherwise(0) for i, p in enumerate(periods)), F.lit(0))
    parts = ledger.where(F.col("datereceived") <= ntz(dates[-1])).groupBy(
        "vanid", span.alias("_span"), columns.alias("_columns")
    ).agg(F.sum("amount").alias("_amount"), F.max("datereceived").alias("_last"))
    # Sorted here while the rows are narrow; a window sorts them with a column for each total.
    parts = parts.repartition("vanid").sortWithinPartitions("vanid", "_span")
    donor = Window.partitionBy("vanid")
    so_far = donor.orderBy("_span")  # with all parts of the row's own span
    totals = parts.select(
        "vanid", "_span", F.lead("_span", 1, len(dates)).over(so_far).alias("_next"),
        *[F.sum(F.when(F.col("_columns").bitwiseAND(1 << i) != 0, F.col("_amount"))).over(so_far)
          .cast("decimal(28,2)").alias(p.column) for i, p in enumerate(periods)],
        F.max("_last").over(so_far).alias("most_recent_contrib"),
    )
    listed = totals.where((F.col("_next") > F.col("_span")) & meets_threshold(THRESHOLD_COLUMNS, threshold))
    # A span's totals hold for all dates up to the donor's next span.
    return listed.withColumn("first_as_of", as_ofs[F.min("_span").over(donor)]).withColumn(
        "as_of", F.explode(F.slice(as_ofs, F.col("_span") + 1, F.col("_next") - F.col("_span")))
    ).drop("_span", "_next")


def donor_summary_history(contributions: DataFrame, contacts: DataFrame, dates: Sequence[datetime] = HISTORY_DATES,
                          threshold=THRESHOLD) -> DataFrame:
    """The donor summary as it would have read on each of several dates.

    Each replay counts the ledger up to its date; profiles are those of
    today. ``first_as_of`` is the first date that lists the donor.
    """
    listed = donor_replays(gift_ledger(contributions), dates, threshold)
    joined = _with_contacts(listed, contacts, donor_profiles, once=F.col("as_of") == F.col("first_as_of"))
    return _individuals(joined).select("as_of", "vanid", "first_as_of", *SUMMARY_COLUMNS[1:])


def donor_summary_as_written(contributions: DataFrame, contacts: DataFrame, as_of=SUMMARY_AS_OF,
                             threshold=THRESHOLD) -> DataFrame:
    """The donor summary with the original report's row fan-out.

    The original joins a table with one row per ledger row and flag code
    back to the ledger. A donor with ``n`` ledger rows holding flag code
    ``c`` ``k_c`` times therefore gets one row per code held, that code's
    flag set, and every sum multiplied by ``n * k_c`` before the threshold
    test. The multiplication is done directly instead of materialising the
    ``n * n * k_c`` joined rows.
    """
    periods = summary_periods(as_of)
    sums = [p.column for p in periods]
    donors = _donor_aggregates(gift_ledger(contributions), periods)
    joined = donors.join(donor_profiles(contacts), "vanid", "left")
    flag_cols = list(FLAG_CODES.values())
    held = F.filter(
        F.array(*[
            F.struct(F.lit(col).alias("code"),
                     F.coalesce(F.col(f"_{col}_copies"), F.lit(0)).cast("long").alias("copies"))
            for col in flag_cols
        ]),
        lambda e: e["copies"] > 0,
    )
    fan = F.when(F.size(held) > 0, held).otherwise(
        F.array(F.struct(F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("copies")))
    )
    rows = joined.select("*", F.explode(fan).alias("_fan"))
    factor = F.col("ledger_rows") * F.col("_fan.copies")
    multiplied = rows.select(
        *[c for c in SUMMARY_COLUMNS if c not in sums and c not in flag_cols],
        *[F.when(F.col("_fan.code") == col, F.lit("Y")).alias(col) for col in flag_cols],
        *[F.when(F.col("_fan.code").isNull(), F.col(s))
          .otherwise(F.col(s) * factor).cast("decimal(28,2)").alias(s) for s in sums],
    )
    kept = _individuals(multiplied).where(meets_threshold(THRESHOLD_COLUMNS, threshold))
    return kept.select(*SUMMARY_COLUMNS)


# ---------------------------------------------------------------- gift history reports

GIFT_CARRY = ["contactscontributionid", "amount", "financialprogramid", "contributionstatusname"]


def gift_designations(contributions: DataFrame) -> DataFrame:
    return contributions.select("contactscontributionid", designation("financialprogramid").alias("designation"))


def first_gift_per_donor(gifts: DataFrame) -> DataFrame:
    """Each donor's earliest gift over all history, with the Monday 00:00 of its week."""
    first = earliest_per_key(gifts, "vanid", "datereceived", GIFT_CARRY)
    return first.select("vanid", "datereceived", week_start_time("datereceived").alias("week"), *GIFT_CARRY)


def first_gift_since(gifts: DataFrame, start=datetime(2021, 1, 1), as_of=SUMMARY_AS_OF) -> DataFrame:
    """Each donor's earliest gift dated from ``start`` to ``as_of`` inclusive."""
    inside = gifts.where(between_times("datereceived", start, as_of))
    return earliest_per_key(inside, "vanid", "datereceived", GIFT_CARRY).select(
        "vanid", "datereceived", "contactscontributionid", "amount", "financialprogramid"
    )


def major_donor_cohort(gifts: DataFrame, start=datetime(2020, 1, 1), end=datetime(2020, 12, 31),
                       threshold=THRESHOLD) -> DataFrame:
    """Donors whose gifts dated ``start`` to ``end`` (inclusive) reach the threshold."""
    return (
        gifts.where(between_times("datereceived", start, end))
        .groupBy("vanid").agg(F.sum("amount").alias("amount_2020_total"))
        .where(F.col("amount_2020_total") >= F.lit(threshold))
    )


WEEKLY_COLUMNS = [
    "week", "vanid", "firstname", "lastname", "organizationcontactofficialname",
    "organizationcontactcommonname", "amount", "datereceived", "contributionstatusname", "designation",
]


def _names(contacts: DataFrame) -> DataFrame:
    return contacts.select(
        "vanid", proper_case("firstname").alias("firstname"), proper_case("lastname").alias("lastname"),
        "organizationcontactofficialname", "organizationcontactcommonname",
    )


def _weekly_rows(first_gifts: DataFrame, contacts: DataFrame, few: bool = False) -> DataFrame:
    """First gifts with their week, designation and donor's names. ``few``: of few donors among all contacts."""
    with_week = first_gifts.withColumn("week", week_start_time("datereceived")).withColumn(
        "designation", designation("financialprogramid")
    )
    named = _with_contacts(with_week, contacts, _names) if few else with_week.join(_names(contacts), "vanid", "left")
    return named.select(*WEEKLY_COLUMNS)


def in_current_week(week: Column | str, as_of) -> Column:
    """The week's Monday lies between ``as_of - 7 days`` and ``as_of`` inclusive.

    This tests the week's start, so it means "this calendar week"; gifts
    later in the week pass as well.
    """
    now = to_datetime(as_of)
    week = F.col(week) if isinstance(week, str) else week
    return (week >= ntz(now - timedelta(days=7))) & (week <= ntz(now))


def first_time_donors_backfill(gifts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every weekly first-time donor report at once: each donor's first gift with its week."""
    first = earliest_per_key(gifts, "vanid", "datereceived", GIFT_CARRY)
    return _weekly_rows(first, contacts)


def first_time_donors(gifts: DataFrame, contacts: DataFrame, as_of=datetime(2021, 8, 18, 12)) -> DataFrame:
    """Donors whose first gift ever falls in the calendar week of ``as_of``.

    The first gift is picked over all history before the week test, so an
    older donor never reappears. Organisations stay in.
    """
    first = earliest_per_key(gifts, "vanid", "datereceived", GIFT_CARRY)
    first = first.where(in_current_week(week_start_time("datereceived"), as_of))
    return _weekly_rows(first, contacts, few=True)


def renewing_donors_backfill(gifts: DataFrame, contacts: DataFrame, cohort_start=datetime(2020, 1, 1),
                             cohort_end=datetime(2020, 12, 31), renewal_start=datetime(2021, 1, 1),
                             as_of=SUMMARY_AS_OF, threshold=THRESHOLD) -> DataFrame:
    """Each major donor of the cohort period with the first gift of the new period."""
    first = _first_renewals(gifts, cohort_start, cohort_end, renewal_start, as_of, threshold)
    return _weekly_rows(first, contacts, few=True)


def _first_renewals(gifts: DataFrame, cohort_start, cohort_end, renewal_start, as_of, threshold) -> DataFrame:
    in_cohort = between_times("datereceived", cohort_start, cohort_end)
    renewal = between_times("datereceived", renewal_start, as_of)
    # One pass over the gifts gives both the cohort total and the first gift of the new period.
    donors = gifts.where(in_cohort | renewal).groupBy("vanid").agg(
        F.sum(F.when(in_cohort, F.col("amount"))).alias("_total"),
        F.min(F.when(renewal, F.struct("datereceived", *GIFT_CARRY))).alias("_first"),
    )
    return donors.where((F.col("_total") >= F.lit(threshold)) & F.col("_first").isNotNull()).select("vanid", "_first.*")


def renewing_donors(gifts: DataFrame, contacts: DataFrame, as_of=datetime(2021, 1, 20, 12),
                    threshold=THRESHOLD, cohort_start=datetime(2020, 1, 1), cohort_end=datetime(2020, 12, 31),
                    renewal_start=datetime(2021, 1, 1)) -> DataFrame:
    """Last period's major donors whose first gift of the new period falls in this week."""
    first = _first_renewals(gifts, cohort_start, cohort_end, renewal_start, as_of, threshold)
    this_week = first.where(in_current_week(week_start_time("datereceived"), as_of))
    return _weekly_rows(this_week, contacts, few=True)


# ---------------------------------------------------------------- lapsed donors and retention

def lapsed_major_donors(gifts: DataFrame, contacts: DataFrame, cohort_start=datetime(2020, 1, 1),
                        cohort_end=datetime(2020, 12, 31), renewal_start=datetime(2021, 1, 1),
                        as_of=SUMMARY_AS_OF, threshold=THRESHOLD) -> DataFrame:
    """Major donors of the cohort period with no gift yet in the new period.

    The complement of the renewal report: members of the cohort (gifts dated
    ``cohort_start`` to ``cohort_end`` summing to the threshold) without any
    gift dated ``renewal_start`` to ``as_of``, with their cohort total and
    their latest gift up to ``as_of``. One aggregate over the gift history
    gives all three per donor.
    """
    in_cohort = between_times("datereceived", cohort_start, cohort_end)
    renewed = between_times("datereceived", renewal_start, as_of)
    upto = between_times("datereceived", None, as_of)
    per_donor = gifts.groupBy("vanid").agg(
        F.sum(F.when(in_cohort, F.col("amount"))).alias("cohort_total"),
        F.count_if(renewed).alias("_renewals"),
        F.max(F.when(upto, F.col("datereceived"))).alias("last_gift_at"),
    )
    lapsed = per_donor.where((F.col("cohort_total") >= F.lit(threshold)) & (F.col("_renewals") == 0))
    return _with_contacts(lapsed, contacts, _names).select(
        "vanid", "firstname", "lastname", "organizationcontactofficialname", "organizationcontactcommonname",
        "cohort_total", "last_gift_at",
    )


def donor_retention_by_year(ledger: DataFrame) -> DataFrame:
    """Donors per calendar year of the ledger, and how many gave the year before.

    ``donors`` gave in the year; ``retained`` also gave in the previous
    year; ``new_donors`` gave for the first time; ``retention_rate`` is
    retained over the previous year's donors (NULL for the first year).
    Donor-years are reduced to one row each before the per-donor window, so
    a donor contributes at most one row per year however often they give.
    """
    years = ledger.select("vanid", F.year("datereceived").alias("year")).distinct()
    w = Window.partitionBy("vanid").orderBy("year")
    flagged = years.select(
        "year",
        (F.lag("year").over(w) == F.col("year") - 1).alias("_retained"),
        F.lag("year").over(w).isNull().alias("_first"),
    )
    per_year = flagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("donors"),
        F.count_if(F.coalesce("_retained", F.lit(False))).alias("retained"),
        F.count_if("_first").alias("new_donors"),
    )
    prev = Window.orderBy("year")
    previous = F.lag("donors").over(prev)
    return per_year.select(
        "year", "donors", "retained", "new_donors",
        F.when(F.lag("year").over(prev) == F.col("year") - 1,
               F.round(F.col("retained") / previous, 4)).alias("retention_rate"),
    )


def donor_giving_gaps(contributions: DataFrame) -> DataFrame:
    """Donors by the longest time between two days on which they gave, longest first.

    Gifts are reduced to days first, so a donor has at most one row a day in
    the window. The time since the last gift is not a gap.
    """
    days = _valid(contributions).select("vanid", F.to_date("datereceived").alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("vanid").orderBy("day"))
    gaps = days.withColumn("gap", F.struct(F.date_diff("day", before).alias("days"), before.alias("start"), F.col("day").alias("end")))
    per_donor = gaps.groupBy("vanid").agg(
        F.count(F.lit(1)).alias("gift_days"), F.max("gap").alias("longest"), F.max("day").alias("last_gift_day")
    )
    return per_donor.where("gift_days > 1").select(
        "vanid", "gift_days", F.col("longest.days").alias("longest_gap_days"), F.col("longest.start").alias("gap_from"),
        F.col("longest.end").alias("gap_to"), "last_gift_day",
    ).orderBy(F.desc("longest_gap_days"))


# ---------------------------------------------------------------- jobs

def _c(spark, d):
    return read_table(spark, d, "contributions")


def _p(spark, d):
    return read_table(spark, d, "contacts")


def run_gift_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct ledger of valid gifts and live soft credits."""
    return gift_ledger(_c(spark, tables_dir))


def run_valid_gifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled gifts that were not cancelled."""
    return valid_gifts(_c(spark, tables_dir))


def run_valid_soft_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live soft credits of valid gifts."""
    return valid_soft_credits(_c(spark, tables_dir))


def run_donor_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger sums per donor by period and program, as of 2021-09-01, before any threshold."""
    return donor_period_totals(gift_ledger(_c(spark, tables_dir)))


def run_donor_most_recent_gift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest ledger gift date per donor."""
    return donor_most_recent_gift(gift_ledger(_c(spark, tables_dir)))


def run_donor_giving_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donors by their longest time between two gifts."""
    return donor_giving_gaps(_c(spark, tables_dir))


def run_donor_latest_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact's most recently modified address."""
    return donor_latest_address(_p(spark, tables_dir))


def run_donor_code_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three activist-code flags of every contact holding one."""
    return donor_code_flags(_p(spark, tables_dir))


def run_donor_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest-priority donor tier of every contact holding one."""
    return donor_tier(_p(spark, tables_dir))


def run_contact_proper_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact's first and last name in report casing."""
    return contact_proper_names(_p(spark, tables_dir))


def run_donor_summary(spark: SparkSession, tables_dir: str, output: str | None = None,
                      as_of=SUMMARY_AS_OF, **settings) -> DataFrame:
    """Write the donor summary for an explicit ``as_of`` and return the stored table."""
    report = donor_summary(_c(spark, tables_dir), _p(spark, tables_dir), as_of=as_of, **settings)
    return write_report(report, output or new_run_dir(spark, "donor_summary"))


def run_donor_summary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The donor summary replayed every three months from 2018-12-01 to 2021-09-01."""
    return donor_summary_history(_c(spark, tables_dir), _p(spark, tables_dir))


def run_donor_summary_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The donor summary with the original flag fan-out (as of 2021-09-01, threshold 250)."""
    return donor_summary_as_written(_c(spark, tables_dir), _p(spark, tables_dir))


def run_gift_designations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Program designation of every gift."""
    return gift_designations(_c(spark, tables_dir))


def run_first_gift_per_donor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each donor's earliest gift over all history, with its week."""
    return first_gift_per_donor(_c(spark, tables_dir))


def run_first_gift_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each donor's earliest gift from 2021-01-01 to 2021-09-01."""
    return first_gift_since(_c(spark, tables_dir))


def run_major_donor_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donors whose 2020 gifts reach 250."""
    return major_donor_cohort(_c(spark, tables_dir))


def run_first_time_donors(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """First-time donors of the calendar week of 2021-08-18 12:00."""
    return first_time_donors(_c(spark, tables_dir), _p(spark, tables_dir), **settings)


def run_first_time_donors_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weekly first-time donor report at once."""
    return first_time_donors_backfill(_c(spark, tables_dir), _p(spark, tables_dir))


def run_renewing_donors(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """2020 major donors whose first 2021 gift falls in the week of 2021-01-20 12:00."""
    return renewing_donors(_c(spark, tables_dir), _p(spark, tables_dir), **settings)


def run_renewing_donors_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 2020 major donor's first gift from 2021-01-01 to 2021-09-01, with its week."""
    return renewing_donors_backfill(_c(spark, tables_dir), _p(spark, tables_dir))


def run_lapsed_major_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2020 major donors with no gift from 2021-01-01 to 2021-09-01."""
    return lapsed_major_donors(_c(spark, tables_dir), _p(spark, tables_dir))


def run_donor_retention_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger donors per calendar year with retained and first-time counts."""
    return donor_retention_by_year(gift_ledger(_c(spark, tables_dir)))


# ---------------------------------------------------------------- DuckDB statements
# Independent DuckDB statements of the same results, over the input tables
# registered as views under their names. Tests compare the jobs with them.

_LEDGER_CTE = """
valid as (
  select * from contributions where contributionstatusid = 6 and datecanceled is null
), credits as (
  select datereceived, financialprogramid, unnest(soft_credits) as c from valid
), ledger as (
  select vanid, datereceived, amount, financialprogramid from valid
  union
  select c.attributedvanid, datereceived, c.amountattributed, financialprogramid
  from credits where c is not null and c.datesuppressed is null
)"""

VALID_GIFTS_SQL = """
select contactscontributionid, vanid, datereceived, amount, financialprogramid
from contributions where contributionstatusid = 6 and datecanceled is null
"""

VALID_SOFT_CREDITS_SQL = """
with g as (
  select contactscontributionid, datereceived, financialprogramid, unnest(soft_credits) as c
  from contributions where contributionstatusid = 6 and datecanceled is null
)
select contactscontributionid, c.attributedvanid, c.amountattributed, datereceived, financialprogramid
from g where c is not null and c.datesuppressed is null
"""

GIFT_LEDGER_SQL = f"with {_LEDGER_CTE} select * from ledger"

_PERIOD_SUMS = """
  sum(case when datereceived <= timestamp '2018-12-31 00:00:00' then amount end) as amount_2017_and_2018_total,
  sum(case when datereceived between timestamp '2019-01-01' and timestamp '2019-12-31' and financialprogramid = 74
      then amount end) as amount_2019_GALA,
  sum(case when datereceived between timestamp '2019-01-01' and timestamp '2019-12-31' and financialprogramid = 73
      then amount end) as amount_2019_GALU,
  sum(case when datereceived between timestamp '2019-01-01' and timestamp '2019-12-31' then amount end)
      as amount_2019_TOTAL,
  sum(case when datereceived between timestamp '2020-01-01' and timestamp '2020-12-31' and financialprogramid = 74
      then amount end) as amount_2020_GALA,
  sum(case when datereceived between timestamp '2020-01-01' and timestamp '2020-12-31' and financialprogramid = 73
      then amount end) as amount_2020_GALU,
  sum(case when datereceived between timestamp '2020-01-01' and timestamp '2020-12-31' and financialprogramid = 77
      then amount end) as amount_2020_OFAC,
  sum(case when datereceived between timestamp '2020-01-01' and timestamp '2020-12-31' then amount end)
      as amount_2020_TOTAL,
  sum(case when datereceived between timestamp '2021-01-01' and timestamp '2021-09-01' and financialprogramid = 74
      then amount end) as amount_2021_GALA,
  sum(case when datereceived between timestamp '2021-01-01' and timestamp '2021-09-01' and financialprogramid = 73
      then amount end) as amount_2021_GALU,
  sum(case when datereceived between timestamp '2021-01-01' and timestamp '2021-09-01' and financialprogramid = 77
      then amount end) as amount_2021_OFAC,
  sum(case when datereceived between timestamp '2021-01-01' and timestamp '2021-09-01' then amount end)
      as amount_2021_TOTAL"""

DONOR_PERIOD_TOTALS_SQL = f"with {_LEDGER_CTE} select vanid, {_PERIOD_SUMS} from ledger group by vanid"

DONOR_MOST_RECENT_GIFT_SQL = (
    f"with {_LEDGER_CTE} select vanid, max(datereceived) as most_recent_contrib from ledger group by vanid"
)

# Title case per run of letters or digits, spelled out for DuckDB (no initcap).
_PROPER = """case when {c} is null then null else array_to_string(list_transform(
  regexp_extract_all({c}, '([\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+)'),
  lambda r: case when regexp_matches(r, '^[\\p{{L}}\\p{{N}}]') then upper(left(r, 1)) || lower(substr(r, 2)) else r end),
  '') end"""


def _proper_sql(column: str) -> str:
    return _PROPER.format(c=column)


CONTACT_PROPER_NAMES_SQL = (
    f"select vanid, {_proper_sql('firstname')} as firstname, {_proper_sql('lastname')} as lastname from contacts"
)

_ADDRESS_CTE = """
addr as (
  select vanid, a.city, a.state, a.zip, a.datemodified,
    row_number() over (partition by vanid order by a.datemodified is null desc, a.datemodified desc,
      a.city desc nulls last, a.state desc nulls last, a.zip desc nulls last) as rn
  from (select vanid, unnest(addresses) as a from contacts) where a is not null
)"""

DONOR_LATEST_ADDRESS_SQL = f"with {_ADDRESS_CTE} select vanid, city, state, zip, datemodified from addr where rn = 1"

_CODE_NAMES = "list_transform(activist_codes, lambda x: x.activistcodename)"

_FLAGS = f"""
  case when list_contains({_CODE_NAMES}, 'FB Moderator') then 'Y' end as moderator_status,
  case when list_contains({_CODE_NAMES}, '2021 Deep Listening') then 'Y' end as dl_2021_status,
  case when list_contains({_CODE_NAMES}, '2020 Deep Canvasser') then 'Y' end as dc_2020_status"""

DONOR_CODE_FLAGS_SQL = f"""
select * from (select vanid, {_FLAGS} from contacts)
where coalesce(moderator_status, dl_2021_status, dc_2020_status) is not null
"""

_TIER = "case " + " ".join(
    f"when list_contains({_CODE_NAMES}, '{t}') then '{t}'" for t in TIERS
) + " end"

DONOR_TIER_SQL = f"select * from (select vanid, {_TIER} as donor_tier from contacts) where donor_tier is not null"

_PROFILE_CTE = f"""
{_ADDRESS_CTE}, profile as (
  select c.vanid, {_proper_sql('c.firstname')} as firstname, {_proper_sql('c.lastname')} as lastname,
    c.organizationcontactofficialname, c.organizationcontactcommonname, a.city, a.state, {_FLAGS},
    len(list_filter({_CODE_NAMES}, lambda x: x = 'FB Moderator')) as k_mod,
    len(list_filter({_CODE_NAMES}, lambda x: x = '2021 Deep Listening')) as k_dl,
    len(list_filter({_CODE_NAMES}, lambda x: x = '2020 Deep Canvasser')) as k_dc,
    {_TIER} as donor_tier
  from contacts c left join (select * from addr where rn = 1) a on a.vanid = c.vanid
)"""

_SUM_NAMES = [p.column for p in summary_periods()]

_THRESHOLD_TEST = " or ".join(f"{c} >= 250" for c in THRESHOLD_COLUMNS)

DONOR_SUMMARY_SQL = f"""
with {_LEDGER_CTE}, {_PROFILE_CTE}, sums as (
  select vanid, max(datereceived) as most_recent_contrib, {_PERIOD_SUMS} from ledger group by vanid
)
select s.vanid, p.firstname, p.lastname, p.organizationcontactofficialname, p.organizationcontactcommonname,
  p.city, p.state, s.most_recent_contrib, p.moderator_status, p.dl_2021_status, p.dc_2020_status,
  {", ".join("s." + c for c in _SUM_NAMES)}, p.donor_tier
from sums s left join profile p on p.vanid = s.vanid
where ({_THRESHOLD_TEST.replace("amount", "s.amount")})
  and p.organizationcontactofficialname is null and p.organizationcontactcommonname is null
"""

# The as-written report, stated the way the original query runs: a flag
# table with one row per ledger row and matching code, joined back to the
# ledger, then grouped on the donor and its flags.
DONOR_SUMMARY_AS_WRITTEN_SQL = f"""
with {_LEDGER_CTE}, {_PROFILE_CTE},
codes as (select vanid, unnest({_CODE_NAMES}) as code from contacts),
flag_rows as (
  select l.vanid,
    case when code = 'FB Moderator' then 'Y' end as moderator_status,
    case when code = '2021 Deep Listening' then 'Y' end as dl_2021_status,
    case when code = '2020 Deep Canvasser' then 'Y' end as dc_2020_status
  from ledger l join codes c on c.vanid = l.vanid
  where code in ('FB Moderator', '2021 Deep Listening', '2020 Deep Canvasser')
), last_gift as (select vanid, max(datereceived) as most_recent_contrib from ledger group by vanid),
grouped as (
  select l.vanid, f.moderator_status, f.dl_2021_status, f.dc_2020_status, {_PERIOD_SUMS}
  from ledger l left join flag_rows f on f.vanid = l.vanid
  group by l.vanid, f.moderator_status, f.dl_2021_status, f.dc_2020_status
)
select g.vanid, p.firstname, p.lastname, p.organizationcontactofficialname, p.organizationcontactcommonname,
  p.city, p.state, m.most_recent_contrib, g.moderator_status, g.dl_2021_status, g.dc_2020_status,
  {", ".join("g." + c for c in _SUM_NAMES)}, p.donor_tier
from grouped g left join profile p on p.vanid = g.vanid join last_gift m on m.vanid = g.vanid
where ({_THRESHOLD_TEST.replace("amount", "g.amount")})
  and p.organizationcontactofficialname is null and p.organizationcontactcommonname is null
"""

GIFT_DESIGNATIONS_SQL = """
select contactscontributionid,
  case financialprogramid when 74 then 'GALA' when 73 then 'GALU' when 77 then 'OFAC' end as designation
from contributions
"""

_FIRST_GIFT_CTE = """
ranked as (
  select *, row_number() over (partition by vanid order by datereceived, contactscontributionid) as rn
  from contributions {where}
), first_gift as (select * from ranked where rn = 1)"""

FIRST_GIFT_PER_DONOR_SQL = f"""
with {_FIRST_GIFT_CTE.format(where="")}
select vanid, datereceived, cast(date_trunc('week', datereceived) as timestamp) as week,
  contactscontributionid, amount, financialprogramid, contributionstatusname
from first_gift
"""

FIRST_GIFT_SINCE_SQL = f"""
with {_FIRST_GIFT_CTE.format(
    where="where datereceived between timestamp '2021-01-01' and timestamp '2021-09-01'")}
select vanid, datereceived, contactscontributionid, amount, financialprogramid from first_gift
"""

MAJOR_DONOR_COHORT_SQL = """
select vanid, sum(amount) as amount_2020_total from contributions
where datereceived between timestamp '2020-01-01' and timestamp '2020-12-31'
group by vanid having sum(amount) >= 250
"""

_WEEKLY_SELECT = f"""
select cast(date_trunc('week', f.datereceived) as timestamp) as week, f.vanid,
  {_proper_sql('c.firstname')} as firstname, {_proper_sql('c.lastname')} as lastname,
  c.organizationcontactofficialname, c.organizationcontactcommonname, f.amount, f.datereceived,
  f.contributionstatusname,
  case f.financialprogramid when 74 then 'GALA' when 73 then 'GALU' when 77 then 'OFAC' end as designation
from first_gift f left join contacts c on c.vanid = f.vanid"""

FIRST_TIME_DONORS_BACKFILL_SQL = f"with {_FIRST_GIFT_CTE.format(where='')} {_WEEKLY_SELECT}"

FIRST_TIME_DONORS_SQL = f"""
select * from ({FIRST_TIME_DONORS_BACKFILL_SQL})
where week between timestamp '2021-08-18 12:00:00' - interval 7 day and timestamp '2021-08-18 12:00:00'
"""

_RENEWAL_WHERE = """where vanid in (select vanid from ({cohort}))
  and datereceived between timestamp '2021-01-01' and timestamp '{as_of}'"""

RENEWING_DONORS_BACKFILL_SQL = "with " + _FIRST_GIFT_CTE.format(
    where=_RENEWAL_WHERE.format(cohort=MAJOR_DONOR_COHORT_SQL, as_of="2021-09-01 00:00:00")
) + _WEEKLY_SELECT

RENEWING_DONORS_SQL = "select * from (with " + _FIRST_GIFT_CTE.format(
    where=_RENEWAL_WHERE.format(cohort=MAJOR_DONOR_COHORT_SQL, as_of="2021-01-20 12:00:00")
) + _WEEKLY_SELECT + """)
where week between timestamp '2021-01-20 12:00:00' - interval 7 day and timestamp '2021-01-20 12:00:00'
"""

LAPSED_MAJOR_DONORS_SQL = f"""
with per_donor as (
  select vanid,
    sum(case when datereceived between timestamp '2020-01-01' and timestamp '2020-12-31' then amount end)
      as cohort_total,
    count(case when datereceived between timestamp '2021-01-01' and timestamp '2021-09-01' then 1 end) as renewals,
    max(case when datereceived <= timestamp '2021-09-01' then datereceived end) as last_gift_at
  from contributions group by vanid
)
select d.vanid, {_proper_sql('c.firstname')} as firstname, {_proper_sql('c.lastname')} as lastname,
  c.organizationcontactofficialname, c.organizationcontactcommonname, d.cohort_total, d.last_gift_at
from per_donor d left join contacts c on c.vanid = d.vanid
where d.cohort_total >= 250 and d.renewals = 0
"""

DONOR_RETENTION_BY_YEAR_SQL = f"""
with {_LEDGER_CTE}, years as (select distinct vanid, year(datereceived) as year from ledger),
per_year as (
  select y.year, count(*) as donors,
    count(case when exists (select 1 from years p where p.vanid = y.vanid and p.year = y.year - 1) then 1 end)
      as retained,
    count(case when not exists (select 1 from years p where p.vanid = y.vanid and p.year < y.year) then 1 end)
      as new_donors
  from years y group by y.year
)
select c.year, c.donors, c.retained, c.new_donors,
  case when p.year is not null then round(c.retained / p.donors, 4) end as retention_rate
from per_year c left join per_year p on p.year = c.year - 1
"""

import pytest

from keycount.plans.leave import clean_leave_days

SCHEMA = "id string, value string, leave_type string, start_date string, days string, approved string"


def test_tolerant_parsing_quarantine_and_counts(spark, scratch):
    # Made-up leave entries, with the ways of typing them that need care.
    usable = [
        ("7", "a", "Sick", None, "1,5", "TRUE"),
        (" 007\t", "b", "sick ", None, "2", "true\n"),
        ("7", "a", None, None, "0.5", None),
        ("7", "a", " ", None, " 3 ", "false"),
        ("9" * 18, "a", "sick", "x", "1", "yes"),
    ]
    rejected = [
        ("9" * 19, "a", "sick", None, "1", "true"), ("٣", "a", "sick", None, "1", "true"), (None, "a", "sick", None, "1", "true"),
        ("", "a", "sick", None, "1", "true"), ("-7", "a", "sick", None, "1", "true"), ("7", "a", "sick", None, None, "true"),
        *(("7", "a", "sick", None, days, "true") for days in ("", "n/a", ".5", "5.", "1,5,0", "1e3", "-1", "1 5")),
    ]
    df = spark.createDataFrame((usable + rejected) * 2, SCHEMA).repartition(3)
    cleaned = clean_leave_days(df, scratch + "/entries")
    assert (cleaned.usable_entries, cleaned.rejected_entries) == (len(usable), len(rejected))
    assert sorted(map(tuple, cleaned.rejected.collect()), key=str) == sorted(rejected, key=str)
    assert sorted(map(tuple, cleaned.totals.collect()), key=str) == sorted(
        [(7, "sick", 2, 3.5, 3.5), (7, None, 1, 0.5, 0.0), (7, "", 1, 3.0, 0.0), (int("9" * 18), "sick", 1, 1.0, 0.0)], key=str
    )
    with pytest.raises(Exception, match="exists"):
        clean_leave_days(df, scratch + "/entries")


def test_no_entries(spark, scratch):
    cleaned = clean_leave_days(spark.createDataFrame([], SCHEMA), scratch + "/entries")
    assert (cleaned.totals.count(), cleaned.rejected.count(), cleaned.usable_entries, cleaned.rejected_entries) == (0, 0, 0, 0)

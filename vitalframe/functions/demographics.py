"""Patient age and age group."""

from pyspark.sql import Column

from .common import between, ladder, year_difference


def age_years(date_of_birth: Column, as_of: Column) -> Column:
    """Calendar-year difference from birth to the as-of date, ignoring the birthday."""
    return year_difference(date_of_birth, as_of)


def age_group(age: Column) -> Column:
    return ladder(
        (age < 18, "Minor"),
        (between(age, 18, 34), "Young Adult"),
        (between(age, 35, 54), "Middle Age"),
        (between(age, 55, 64), "Pre-Senior"),
        (age >= 65, "Senior"),
    )

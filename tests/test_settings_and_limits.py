"""Very large percents, empty exports and state kept apart by settings."""

import datetime as dt
from pyspark.sql import functions as F

from matwise import DeclarationSettings
from matwise.functions import weights


def test_a_very_long_percent_still_gives_a_weight(spark):
    row = spark.range(1).select(weights.component_units(F.lit(871234567890123), F.lit(200), F.lit(600)).alias("u"))
    kg, rounded, share = row.select(weights.units_to_kg(F.col("u")), weights.units_to_rounded_kg(F.col("u")), weights.share_percent(F.col("u"), F.col("u"))).first()
    assert abs(kg - 871234567890123 * 1.2) < 1 and abs(rounded - kg) < 1 and share == 100.0


def test_every_setting_has_its_own_state():
    assert DeclarationSettings().state_tag == DeclarationSettings().state_tag
    assert DeclarationSettings().state_tag != DeclarationSettings(countries=("DE",)).state_tag

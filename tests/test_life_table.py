"""A life table worked by hand, and one computed step by step."""

import pytest
from pyspark.sql import functions as F

from vitalis.plans import causes
from vitalis.sources.tables import AGE_BAND_POPULATION, CAUSE_CROSSTAB, CROSSTAB_AGE_COLUMNS


def test_three_bands_by_hand(spark):
    # Of all, 0.1 / (1 + 0.5 * 0.1) = 2/21 die in their first year, having lived half of it: 1 - 1/21 years each.
    # In the next four years the rate is 0: everybody lives four. Then people live 1 / 0.05 = 20 years.
    bands = F.expr("array(named_struct('deaths', 10D, 'people', 100D, 'width', 1D), named_struct('deaths', 0D, 'people', 50D, 'width', 4D),"
                   " named_struct('deaths', 5D, 'people', 100D, 'width', null))")
    assert spark.range(1).select(causes.expectancy(bands)).first()[0] == pytest.approx(20 / 21 + 19 / 21 * 4 + 19 / 21 * 20)


def test_gains_equal_a_table_computed_step_by_step(spark):
    starts = [0, 1, *range(5, 90, 5)]
    people = [1000.0 + 10 * i for i in range(19)]
    own = {"01. Uno": [i + 1 for i in range(19)], "02. Dos": [2] * 18 + [30]}  # made-up deaths
    rows = [(2020, i, label, sum(d), *d, None) for i, (label, d) in enumerate(own.items())]
    rows += [(2020, 7, "   Parte de dos", 5, *[5] * 19, None), (2020, 8, "Nota", None, *[None] * 20)]
    tab = spark.createDataFrame(rows, CAUSE_CROSSTAB)
    bands = spark.createDataFrame([(2020, i + 1, a, None, None, int(p)) for i, (a, p) in enumerate(zip(starts, people))], AGE_BAND_POPULATION)

    def expected(deaths):
        alive, years = 1.0, 0.0
        for i in range(18):
            width, lived, rate = starts[i + 1] - starts[i], [0.5, 1.5, 2.5][min(i, 2)], deaths[i] / people[i]
            dying = alive * min(1.0, width * rate / (1 + (width - lived) * rate))
            years, alive = years + (alive - dying) * width + dying * lived, alive - dying
        return years + alive * people[18] / deaths[18]

    every = [sum(d) for d in zip(*own.values())]
    for row in causes.life_expectancy_gains(tab, bands).collect():
        without = expected([a - b for a, b in zip(every, own[row.causa])])
        assert (row.esperanza, row.esperanza_sin_causa) == (pytest.approx(expected(every)), pytest.approx(without))
        assert row.ganancia == pytest.approx(without - expected(every))
    assert len(CROSSTAB_AGE_COLUMNS) == len(starts)
    nobody = bands.withColumn("poblacion", F.when(F.col("ordinal") != 3, F.col("poblacion")).otherwise(0))
    assert {r.esperanza for r in causes.life_expectancy_gains(tab, nobody).collect()} == {None}
    alone = tab.where("fila = 1")
    assert [r.esperanza_sin_causa for r in causes.life_expectancy_gains(alone, bands).collect()] == [None]

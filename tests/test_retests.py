import numpy as np
import pytest
from sortfloor.operators.learners import Boosted, Forest, Perceptron

SAMPLES_SQL = """
with d as (select substr(producttype, 1, 11) as product_type, testprgrev, lot, wafer, measstep, x, y, sbin, submeasstep from die_export
           where wafer is not null and x is not null and y is not null and sbin is not null),
b as (select * exclude (sbin, submeasstep), min(sbin) as label from d where submeasstep = 'B' group by all),
a as (select distinct * exclude submeasstep from d where submeasstep = 'A' and sbin <> 0)
select product_type, testprgrev, count(*) as samples, count(*) filter (label = 0) as recovered
from a join b using (product_type, testprgrev, lot, wafer, measstep, x, y) group by all"""


@pytest.mark.parametrize("kind", [Forest, Boosted, Perceptron])
def test_learners_find_a_rule_that_needs_two_features(kind):
    random = np.random.default_rng(0)
    x = random.normal(size=(900, 5))
    y = (x[:, 0] * x[:, 1] > 0) + 2 * (x[:, 2] > 1)
    model = kind.fit(x[:700], y[:700], 4)
    chance = model.chances(x[700:])
    assert np.allclose(chance.sum(axis=1), 1) and (chance.argmax(axis=1) == y[700:]).mean() > 0.8


def groups(spark):
    """Made-up rows: group a has two labels, b has one, c is only asked for."""
    rows = [("a", i, [float(i % 2), float(i % 7)], 3 * (i % 2)) for i in range(60)] + [("b", 100, [1.0, 1.0], 7)]
    return spark.createDataFrame(rows, "g string, id long, features array<double>, label int")

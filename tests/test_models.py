"""Jobs without a fixed answer, checked against brute force, round trips or held-out figures."""

import numpy as np
from frames import spark_rows

from climgap.plans import means
from climgap.plans.common import readings_for, stations_for


def test_monthly_means_do_not_depend_on_partitioning(spark, sf001):
    r, s = readings_for(spark, sf001), stations_for(spark, sf001)
    from climgap.plans.ranking import monthly_means

    a = spark_rows(monthly_means(r, s))
    b = spark_rows(monthly_means(r.repartition(13), s.repartition(3)))
    assert a == b

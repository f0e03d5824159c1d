"""Which chart rows the first-day score keeps.  All rows are made up for the test."""

from dataclasses import replace

from icuspark.plans import sofa

from .compare import assert_same_frames
from .small_tables import HOUR, KEYS, T0, charted, inputs

HEART_RATE, MEAN_PRESSURE, SPO2, FIO2, WEIGHT = 211, 52, 646, 190, 762


def test_rows_out_of_reach_are_left_out_and_the_score_stays_the_same(spark):
    late_gas = 70
    near = [charted(WEIGHT, -24, 80.0), charted(MEAN_PRESSURE, 0, 60.0), charted(HEART_RATE, 24, 90.0), charted(SPO2, 40, 95.0),
            charted(FIO2, late_gas - 4, 0.5), charted(SPO2, late_gas, 97.0)]
    far = [charted(WEIGHT, -25, 60.0), charted(FIO2, late_gas + 1, 0.9), charted(MEAN_PRESSURE, 1, 50.0, icustay_id=None),
           charted(MEAN_PRESSURE, 1, 50.0, charttime=None), charted(MEAN_PRESSURE, 1, 50.0, icustay_id=999), charted(1, 1, 1.0)]
    stay = {**KEYS, "intime": T0, "outtime": T0 + 90 * HOUR}
    inp = inputs(
        spark, icustays=[stay, stay, {"subject_id": 2, "hadm_id": 20, "icustay_id": 200}], chartevents=[*near, near[1], *far],
        blood_gas_first_day=[{**KEYS, "charttime": T0 + h * HOUR, "specimen": "ART", "po2": 80.0} for h in (2, late_gas)] + [{"po2": 80.0}],
        inputevents_cv=[{**KEYS, "row_id": 1, "itemid": 30047, "charttime": T0 + HOUR, "rate": 8.0}])
    kept = sofa.first_day_chart_rows(inp.icustays, inp.blood_gas_first_day, inp.chartevents)
    assert sorted(r["row_id"] for r in kept.collect()) == sorted(r["row_id"] for r in [*near, near[1]])
    for variant in ("default", "original"):
        assert_same_frames(sofa.sofa_components(replace(inp, chartevents=kept), variant), sofa.sofa_components(inp, variant))

"""First-day features of made-up rows with known answers: every code, bound and window."""

import datetime as dt

import pytest

from icuspark.plans import blood_gas, echo, gcs, labs, sofa, urine, vasopressors, vitals

from .small_tables import HOUR, KEYS, T0, charted, inputs, table

# Item codes of each vital sign with the values between which a reading counts, ends left out.
VITALS = [("heartrate", [211, 220045], 0, 300), ("sysbp", [51, 442, 455, 6701, 220179, 220050], 0, 400),
          ("diasbp", [8368, 8440, 8441, 8555, 220180, 220051], 0, 300),
          ("meanbp", [456, 52, 6702, 443, 220052, 220181, 225312], 0, 300), ("resprate", [615, 618, 220210, 224690], 0, 70),
          ("tempc", [223762, 676], 10, 50), ("spo2", [646, 220277], 0, 100.5),
          ("glucose", [807, 811, 1529, 3745, 3744, 225664, 220621, 226537], 0, None)]
FAHRENHEIT = [223761, 678]
# Item codes of each analyte with the highest value that counts.
LABS = [("aniongap", [50868], 10000), ("albumin", [50862], 10), ("bands", [51144], 100), ("bicarbonate", [50882], 10000),
        ("bilirubin", [50885], 150), ("creatinine", [50912], 150), ("chloride", [50806, 50902], 10000),
        ("glucose", [50809, 50931], 10000), ("hematocrit", [50810, 51221], 100), ("hemoglobin", [50811, 51222], 50),
        ("lactate", [50813], 50), ("platelet", [51265], 10000), ("potassium", [50822, 50971], 30), ("ptt", [51275], 150),
        ("inr", [51237], 50), ("pt", [51274], 150), ("sodium", [50824, 50983], 200), ("bun", [51006], 300),
        ("wbc", [51300, 51301], 1000)]
URINE = [40055, 43175, 40069, 40094, 40715, 40473, 40085, 40057, 40056, 40405, 40428, 40086, 40096, 40651, 226559, 226560,
         226561, 226584, 226563, 226564, 226565, 226567, 226557, 226558, 227489]
IRRIGANT = 227488


def stay(number):
    """A stay of its own for one item code."""
    return {"subject_id": number, "hadm_id": number, "icustay_id": number}


def test_vital_signs(spark):
    rows, stays, expected = [], [], {}
    for concept, codes, low, high in [*VITALS, ("tempc", FAHRENHEIT, 70, 120)]:
        for code in codes:
            stays.append({**stay(code), "intime": T0})
            middle = (low + (high or 1000)) / 2
            rows += [charted(code, h, v, **stay(code)) for h, v in
                     [(0, middle), (24, middle + 1), (1, float(low)), (2, float(low if high is None else high)), (24.01, middle + 5), (-0.01, middle - 5)]]
            rows += [charted(code, 3, middle + 3, error=1, **stay(code)), charted(code, 0, middle, **stay(code))]
            seen = [middle, middle + 1] if code not in FAHRENHEIT else [(middle - 32) / 1.8, (middle - 31) / 1.8]
            expected[code] = (concept, seen[0], seen[1], sum(seen) / 2)
    got = vitals.vitals_first_day(table(spark, "icustays", stays), table(spark, "chartevents", rows)).collect()
    assert len(got) == len(expected)
    for r in got:
        concept, *stats = expected[r.icustay_id]
        assert [r[f"{concept}_{s}"] for s in ("min", "max", "mean")] == pytest.approx(stats), concept
        assert sum(v is not None for v in r.asDict().values()) == 6
    full = table(spark, "chartevents", [charted(646, 1, 100.0)])
    assert vitals.vitals_first_day(table(spark, "icustays", [{**KEYS, "intime": T0}]), full).first().spo2_max == 100


def test_laboratory_values(spark):
    rows, stays, expected = [], [], {}
    for concept, codes, cap in LABS:
        for code in codes:
            stays.append({**stay(code), "intime": T0})
            for i, (h, v) in enumerate([(-6, cap / 2), (24, float(cap)), (1, 0.0), (2, cap * 1.01), (-6.01, 0.1), (24.01, 0.1)]):
                rows.append({**stay(code), "row_id": code * 10 + i, "itemid": code, "charttime": T0 + h * HOUR, "valuenum": v})
            expected[code] = (concept, cap / 2, cap)
    got = labs.labs_first_day(table(spark, "icustays", stays), table(spark, "labevents", rows)).collect()
    assert {r.icustay_id: (c, r[f"{c}_min"], r[f"{c}_max"]) for r in got for c in [expected[r.icustay_id][0]]} == expected


def test_urine_output(spark):
    amounts = [(code, 1, 10.0) for code in URINE] + [(IRRIGANT, 2, 30.0), (IRRIGANT, 3, -7.0), (URINE[0], 24.1, 999.0), (1, 1, 999.0)]
    rows = [{**KEYS, "row_id": i, "itemid": c, "charttime": T0 + h * HOUR, "value": v} for i, (c, h, v) in enumerate(amounts)]
    got = urine.urine_output_first_day(table(spark, "icustays", [{**KEYS, "intime": T0}]), table(spark, "outputevents", rows + rows[:1]))
    assert got.first().urineoutput == 10 * len(URINE) - 30 - 7


def test_coma_scale(spark):
    motor, verbal, eyes = (454, 223901), (723, 223900), (184, 220739)
    stays = [{**stay(i), "intime": T0} for i in range(1, 6)]
    rows = [charted(motor[0], 1, 4.0, **stay(1)), charted(verbal[0], 1, 3.0, **stay(1)), charted(eyes[0], 1, 2.0, **stay(1)),
            # The eyes carry over for less than six hours; what is missing counts as normal.
            charted(eyes[1], 1, 1.0, **stay(2)), charted(motor[1], 6.9, 5.0, **stay(2)), charted(motor[1], 13, 3.0, **stay(2)),
            charted(verbal[0], 1, 1.0, **{**stay(3), "value": "1.0 ET/Trach"}),
            charted(verbal[1], 1, 1.0, **{**stay(4), "value": "No Response-ETT"}), charted(motor[1], 1, 1.0, **stay(4))]
    got = gcs.gcs_first_day(table(spark, "icustays", stays), table(spark, "chartevents", rows)).collect()
    assert {r.icustay_id: (r.mingcs, r.endotrachflag) for r in got} == {1: (9, 0), 2: (11, 0), 3: (15, 1), 4: (15, 1), 5: (None, None)}


def test_arterial_gases(spark):
    gas = [{**stay(i), "charttime": T0 + 5 * HOUR, "specimen": s, "po2": p, "pco2": 40.0, "fio2": f}
           for i, s, p, f in [(1, "ART", 80.0, None), (2, "ART", 80.0, 40.0), (3, "VEN", 20.0, None), (4, None, 120.0, None),
                              (5, "ART", None, 50.0), (6, None, 5.0, None), (7, "ART", 90.0, None), (8, "ART", 80.0, None)]]
    chart = [charted(223835, 1, 0.5, **stay(1)), charted(646, 3, 97.0, **stay(1)), charted(223835, 0.9, 0.5, **stay(2)),
             charted(646, 2.9, 97.0, **stay(2)), charted(190, 4, 0.2, **stay(7)), charted(3420, 5, 60.0, **stay(8))]
    rows = blood_gas.blood_gas_first_day_arterial(table(spark, "blood_gas_first_day", gas), table(spark, "chartevents", chart)).collect()
    got = {r.icustay_id: (r.spo2, r.fio2_chartevents, r.pao2fio2, r.aado2_calc) for r in rows}
    assert got == {1: (97, 50, 160, 0.5 * 713 - 50 - 80), 2: (None, None, 200, pytest.approx(0.4 * 713 - 50 - 80)),
                   4: (None, None, None, None), 7: (None, None, None, None),
                   8: (None, 60, pytest.approx(8000 / 60), pytest.approx(0.6 * 713 - 50 - 80))}
    assert {r.icustay_id: r.specimen_pred for r in rows}[4] == "ART"


def test_weights_and_vasopressors(spark):
    note = "Height: (in) 70\nWeight (lb): 200\nDate/Time: 5/1/2130 at 9:30\n"
    notes = [{"row_id": i, "subject_id": i, "hadm_id": i, "chartdate": dt.date(2130, 5, 1), "category": c, "text": note}
             for i, c in [(3, "Echo"), (1, "Echo"), (4, "Nursing")]]
    chart = [charted(762, 1, 80.0, **stay(1)), charted(3581, -24, 200.0, **stay(1)), charted(3582, 2, 1600.0, **stay(2)),
             charted(226512, 25, 70.0, **stay(3))]
    pressors = [(1, 30047, 10.0), (1, 30120, 0.3), (1, 30044, 5.0), (1, 30119, 0.2), (2, 30309, 0.1), (1, 30043, 4.0), (2, 30307, 6.0),
                (1, 30042, 2.0), (2, 30306, 3.0), (4, 30047, 9.0)]
    cv = [{**stay(s), "row_id": i, "itemid": c, "charttime": T0 + HOUR, "rate": r} for i, (s, c, r) in enumerate(pressors)]
    mv = [{**stay(1), "row_id": i, "itemid": c, "starttime": T0, "endtime": T0 + HOUR, "rate": r, "statusdescription": s}
          for i, (c, r, s) in enumerate([(221906, 0.1, "Stopped"), (221906, 9.0, "Rewritten"), (221906, 9.0, None), (221289, 0.2, "Paused"),
                                         (221662, 3.0, "Stopped"), (221653, 4.0, "Stopped")])]
    inp = inputs(spark, icustays=[{**stay(i), "intime": T0} for i in (1, 2, 3, 4)], chartevents=chart, noteevents=notes,
                 inputevents_cv=cv, inputevents_mv=mv)
    assert echo.echo_data(inp.noteevents).where("hadm_id = 3").first().charttime == dt.datetime(2130, 5, 1, 9, 30)
    weights = sofa.stay_weight_of(inp)
    pound, ounce = 0.45359237, 0.0283495231
    first = (80 + 200 * pound) / 2
    assert {r[0]: (r[1], r[2]) for r in weights.collect()} == {
        1: (pytest.approx(first), "chart"), 2: (pytest.approx(1600 * ounce), "chart"), 3: (pytest.approx(200 * pound), "echo"), 4: (None, None)}
    older = {r.icustay_id: tuple(r)[1:] for r in vasopressors.vasopressors_cv(inp.icustays, inp.inputevents_cv, weights).collect()}
    assert older == {1: (pytest.approx(10 / first), 0.3, pytest.approx(5 / first), 0.2, 4, 2), 2: (None, None, None, 0.1, 6, 3),
                     4: (None,) * 6}
    assert tuple(vasopressors.vasopressors_mv(inp.icustays, inp.inputevents_mv).first()) == (1, 0.1, 0.2, 3, 4)

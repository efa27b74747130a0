import math
import re

from airlens.functions.draws import poisson_cdf
from airlens.functions.parsing import CSV_FIELD_PATTERN, DECIMAL_PATTERN
from airlens.layouts import CARDIO, CARDIO_GRID, FEATURES, MORTALITY_GRID, MORTALITY_PRESET, RESP


def test_grids_have_their_sizes_and_order():
    assert len(MORTALITY_GRID.candidates) == 16 and len(CARDIO_GRID.candidates) == 54
    first, second, last = CARDIO_GRID.candidates[0], CARDIO_GRID.candidates[1], CARDIO_GRID.candidates[-1]
    assert first == dict(max_bins=25, max_depth=5, num_trees=20, impurity="entropy")
    assert second["impurity"] == "gini" and second["max_bins"] == 25
    assert last == dict(max_bins=50, max_depth=12, num_trees=100, impurity="gini")


def test_layout_offsets():
    assert len(FEATURES) == 15
    assert RESP.used_fields()[0] == ("label", 21) and CARDIO.used_fields()[0] == ("mortalityclass", 41)
    assert [off for _, off in RESP.used_fields()[1:]] == list(range(5, 20))
    assert RESP.min_fields == 22 and CARDIO.min_fields == 42
    params = MORTALITY_PRESET.as_params()
    assert (params["impurity"], params["maxDepth"], params["numTrees"], params["maxBins"]) == ("gini", 3, 20, 32)


def test_poisson_cdf():
    for mean in (0.0, 0.05, 0.2, 1.0, 7.5):
        cdf = poisson_cdf(mean)
        assert all(b >= a for a, b in zip(cdf, cdf[1:]))
        assert abs(cdf[0] - math.exp(-mean)) < 1e-15
        assert 1 - cdf[-1] < 1e-12


def _csv(line):
    return [m.group(1) for m in re.finditer(CSV_FIELD_PATTERN, "," + line)]


def test_csv_pattern_fields():
    assert _csv('a,"b,c",,"d""e"') == ["a", '"b,c"', "", '"d""e"']
    assert _csv(",") == ["", ""] and _csv("") == [""] and _csv("a,") == ["a", ""]
    # Made-up note text with quotes and commas, as a long free-text field would hold.
    note = '"' + 'x, ""y"" ' * 500 + '"'
    assert len(_csv("1," + note + ",2")) == 3


def test_decimal_pattern():
    ok = ["12", "12.0", "1.2E1", "0e0", "-3.5", "+4", ".5", "5."]
    bad = ["", "NaN", "inf", "1,2", "0x10", "12a", "1e", " "]
    assert all(re.match(DECIMAL_PATTERN, s) for s in ok)
    assert not any(re.match(DECIMAL_PATTERN, s) for s in bad)

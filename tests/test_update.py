"""Carrying a snapshot over to the next month, against a full rebuild."""

from collections import Counter

import pytest

from supplyshare.functions.dates import publication_day
from supplyshare.operators.contracts import in_window
from supplyshare.plans import refresh
from supplyshare.plans.stages import LATER, REGISTRY_INPUTS, Stages
from supplyshare.sources.storage import latest_snapshot


def bag(df):
    columns = [c for c, kind in df.dtypes if kind != "double"]
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_update_equals_a_full_rebuild(spark, tmp_path, request, tables):
    base = request.getfixturevalue(tables)
    later = Stages(spark, base, LATER)

    def published(as_of):
        return later.inputs.contracts.where(in_window(publication_day("dataPublicacaoPncp"), as_of))

    earlier = refresh.run_refresh(spark, base, f"{tmp_path}/monthly", published(refresh.LAST_MONTH))
    updated = refresh.run_update(earlier, later, f"{tmp_path}/monthly", refresh.LAST_MONTH, refresh.THIS_MONTH)
    assert latest_snapshot(spark, f"{tmp_path}/monthly").run == updated.run

    new_inputs = {name: later.inputs.table(name + LATER) for name in REGISTRY_INPUTS}
    new_inputs |= {"contracts": published(refresh.THIS_MONTH), "activities": later.inputs.activities}
    for name, df in new_inputs.items():
        df.write.parquet(f"{tmp_path}/inputs/{name}.parquet")
    rebuilt = refresh.run_refresh(spark, f"{tmp_path}/inputs", f"{tmp_path}/rebuilt")

    manifest = {r.table_name: r for r in updated.read(refresh.MANIFEST).collect()}
    assert list(manifest) == list(refresh.TABLES)
    for name in refresh.TABLES:
        before, after = bag(earlier.read(name)), bag(updated.read(name))
        assert after == bag(rebuilt.read(name)), name
        expected = (before.total(), after.total(), (before - after).total(), (after - before).total())
        assert tuple(manifest[name])[1:] == expected, name


def test_failed_update_leaves_the_earlier_snapshot(spark, tmp_path, tiny):
    earlier = refresh.run_refresh(spark, tiny, f"{tmp_path}/monthly")
    broken = Stages(spark, tiny, LATER)
    broken = Stages(spark, tiny, LATER, tables={"contracts": broken.inputs.contracts.drop("valorGlobal")})
    with pytest.raises(Exception, match="valorGlobal"):
        refresh.run_update(earlier, broken, f"{tmp_path}/monthly", refresh.LAST_MONTH, refresh.THIS_MONTH)
    assert latest_snapshot(spark, f"{tmp_path}/monthly").run == earlier.run

"""The table-operation session checked step by step against direct counts."""

from quarry.plans import cell_jobs
from tests.compare import duck


def test_session_steps(spark, sf001):
    steps = {r["step"]: r["result"] for r in cell_jobs.cell_table_session_job(spark, sf001).collect()}
    con = duck(sf001)
    declared = "(SELECT family FROM cell_families WHERE table_name = 'campus:student')"
    cells = f"(SELECT * FROM wide_cells WHERE table_name = 'campus:student' AND family IN {declared})"

    def one(sql):
        return con.execute(sql).fetchone()[0]

    current = f"(SELECT DISTINCT rowkey, family, qualifier FROM {cells})"
    assert steps["create_namespace"] == 1 and steps["create_table"] == 1
    assert steps["put"] == one(f"SELECT count(*) FROM {cells}")
    assert steps["scan"] == one(f"SELECT count(*) FROM {current}")
    assert steps["scan_range"] == one(
        f"SELECT count(*) FROM {current} WHERE rowkey >= 'S000000000' AND rowkey < 'S000000010'")
    assert steps["get_row"] == one(f"SELECT count(*) FROM {current} WHERE rowkey = 'S000000001'")
    assert steps["count_rows"] == one(f"SELECT count(DISTINCT rowkey) FROM {cells}")
    assert steps["delete_rows"] == one(
        f"SELECT count(DISTINCT rowkey) FROM {cells} WHERE rowkey NOT IN ('S000000000', 'S000000001')")
    assert steps["drop_table"] == 0 and steps["drop_namespace"] == 0

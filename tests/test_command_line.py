"""The command that a scheduler calls every night."""

from made_up_rows import frame, sorted_rows
from coursepulse.__main__ import main
from coursepulse.plans import nightly, refresh
from coursepulse.schemas import COURSE_SALES, USER_CONNECTIONS
from coursepulse.sources import store


def test_nightly_fails_without_its_input_and_succeeds_with_it(spark, tmp_path):
    tables, root = str(tmp_path / "raw"), str(tmp_path / "store")
    command = ["nightly", "--tables", tables, "--store", root, "--run-date", "2026-01-03"]
    assert main(command) == 1
    frame(spark, COURSE_SALES, """
p1,u1,A,10,COMPLETED,2026-01-01,,2026-01-02 03:00:00
p2,u1,A,5,COMPLETED,2026-01-01,,2026-01-03 03:00:00
""").write.parquet(f"{tables}/course_sales.parquet")
    frame(spark, USER_CONNECTIONS, "v1,u1,2026-01-02 08:00:00,8,MOBILE,/courses/1").write.parquet(
        f"{tables}/user_connections.parquet")
    assert main(command) == 0
    mart = store.read_month_mart(spark, f"{root}/sales/mart").collect()
    assert [(r.course_id, int(r.daily_revenue)) for r in mart] == [("A", 10)]
    assert [tuple(r) for r in spark.read.parquet(f"{root}/hourly_traffic/hourly_mart").collect()] == [(8, 1)]


def test_a_night_that_failed_in_any_step_can_be_run_again(spark, tmp_path, monkeypatch, capsys):
    """Made-up sales of two nights; the second night fails once in each step, then runs clean."""
    raw = frame(spark, COURSE_SALES, """
p1,u1,A,10,COMPLETED,2026-01-01,,2026-01-02 03:00:00
p2,u1,A,5,COMPLETED,2026-01-01,,2026-01-03 03:00:00
p3,u1,B,7,COMPLETED,2026-01-02,,2026-01-03 03:00:00
p4,u1,,1,CANCELLED,2026-01-02,,2026-01-03 03:00:00
""")
    raw.write.parquet(f"{tmp_path}/raw/course_sales.parquet")
    frame(spark, USER_CONNECTIONS, "v1,u1,2026-01-03 08:00:00,8,MOBILE,/courses/1").write.parquet(
        f"{tmp_path}/raw/user_connections.parquet")

    def run(store_name, day):
        return main(["nightly", "--tables", f"{tmp_path}/raw", "--store", f"{tmp_path}/{store_name}",
                     "--run-date", day, "--database", f"night_{store_name}"])

    def tables(store_name):
        return (sorted_rows(store.read_month_mart(spark, f"{tmp_path}/{store_name}/sales/mart")),
                sorted_rows(spark.table(f"night_{store_name}.daily_course_sales_mtd")),
                sorted_rows(spark.table(f"night_{store_name}.course_popularity_rank")))

    assert (run("clean", "2026-01-03"), run("clean", "2026-01-04")) == (0, 0)
    assert capsys.readouterr().out.splitlines()[5:] == [
        "extract\tcourse_sales\t3", "transform\tmart_daily_course_sales_mtd\t2",
        "transform\tmart_course_popularity_rank\t2", "load\tdaily_course_sales_mtd\t2", "load\tcourse_popularity_rank\t2"]
    assert run("broken", "2026-01-03") == 0

    started = []
    for failing in nightly.NIGHT:
        def steps(name, work):
            def step(*args):
                started.append(name)
                yield from work(*args)
                if name == failing:
                    raise refresh.RefreshError("made up for this test")
            return step
        with monkeypatch.context() as patch:
            patch.setattr(nightly, "NIGHT", {name: steps(name, work) for name, work in nightly.NIGHT.items()})
            assert run("broken", "2026-01-04") == 1
    assert started == ["extract", "extract", "transform", "extract", "transform", "load"]
    assert run("broken", "2026-01-04") == 0
    assert tables("broken") == tables("clean")
    assert run("broken", "2026-01-06") == 0 and tables("broken") == tables("clean")

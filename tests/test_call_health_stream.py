"""The health of model calls, kept by a stream."""

from __future__ import annotations

from catalog_enrich.session import new_run_dir
from catalog_enrich.streaming import call_health_stream


def test_state_is_not_gathered_in_one_task(spark, odd, monkeypatch):
    plans, publish = [], call_health_stream.publish

    def keep_plan(rows, *where):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        publish(rows, *where)

    monkeypatch.setattr(call_health_stream, "publish", keep_plan)
    log = spark.read.parquet(f"{odd}/model_replies.parquet")
    run = new_run_dir(spark, "test")
    log.write.parquet(f"{run}/log")
    arriving = spark.readStream.schema(log.schema).parquet(f"{run}/log")
    call_health_stream.start_call_health_stream(arriving, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    assert plans and all("Exchange" in plan and "Coalesce" not in plan for plan in plans)
    health = call_health_stream.read_call_health(spark, f"{run}/out")
    assert sorted(map(str, health.collect())) == sorted(map(str, call_health_stream.model_call_health(log).collect()))

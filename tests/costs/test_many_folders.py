"""Reading a table partitioned by workbook does not launch one listing task per directory."""

from rulefold.sinks.files import FileLayout
from rulefold.sinks.target import Table


def test_partition_directories_are_listed_in_bulk(spark, target):
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    num_workbooks = 40 + sc.defaultParallelism
    df = spark.range(2 * num_workbooks).selectExpr(
        "id div 2 AS workbook", "id % 2 AS sheet"
    )
    layout = FileLayout(folders=["workbook", "sheet"], one_file=True)
    target.commit({"lines": Table(df, layout)})
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        lines_df = target.read("lines")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism
    assert lines_df.count() == 2 * num_workbooks and spark.conf.getAll == original_conf

"""Convert wide device snapshots (one row per device) into labelled metric samples."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge import vocabulary as names
from fleetgauge.functions.payloads import is_finite
from fleetgauge.sources.folders import repartition_for_expansion

# Maps each label to its source column in the snapshot.
SNAPSHOT_LABELS = {
    "gpu_idx": "gpu_index",
    "gpu_uuid": "gpu_uuid",
    "device": "device",
    "model_name": "model_name",
    "host": "hostname",
    "pci_bus_id": "pci_bus_id",
    "cloud": "cloud_provider",
    "region": "cloud_region",
}

# Maps each gauge to a SQL expression over the snapshot. Memory utilization is not polled, so it is
# estimated as 70% of GPU utilization.
SNAPSHOT_GAUGES = {
    names.GPU_UTIL: "util",
    names.MEM_COPY_UTIL: "util * 0.7",
    names.GPU_TEMP: "temp_c",
    names.POWER_USAGE: "power_w",
    names.FB_USED: "fb_used",
    names.FB_FREE: "fb_total - fb_used",
    names.SM_CLOCK: "sm_clock",
    names.MEM_CLOCK: "mem_clock",
    names.XID_ERRORS: "xid_last",
    names.ENGINE_ACTIVE: "util / 100",
    names.NVLINK_TOTAL: "nvlink_mb",
}


def unpivot_snapshots(
    snapshots: DataFrame,
    labels: Mapping[str, str] = SNAPSHOT_LABELS,
    gauges: Mapping[str, str] = SNAPSHOT_GAUGES,
    time_column: str = "snapshot_time",
) -> DataFrame:
    """Unpivot snapshots to one row (time, name, value, labels...) per finite gauge value.

    `labels` and `gauges` map names to SQL expressions over the wide row.
    """
    stack_args = ", ".join(f"'{name}', double({expr})" for name, expr in gauges.items())
    return snapshots.selectExpr(
        f"{time_column} AS time",
        f"stack({len(gauges)}, {stack_args}) AS (name, value)",
        *(f"string({expr}) AS {label}" for label, expr in labels.items()),
    ).filter(is_finite("value"))


def snapshot_label_sets(snapshots: DataFrame) -> DataFrame:
    """Convert snapshots to the `scrapes.parse_label_sets` schema, with one target per host."""
    label_args = ", ".join(
        f"'{names.LABELS[label]}', string({expr})"
        for label, expr in SNAPSHOT_LABELS.items()
    )
    gauge_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in SNAPSHOT_GAUGES.items()
    )
    samples_expr = f"""transform(
        filter(map_entries(map({gauge_args})), reading -> abs(reading.value) < double('inf')),
        reading -> struct(
            int(NULL) AS line_no, string(NULL) AS line, reading.key AS name, reading.value AS value,
            snapshot_time AS time, string(NULL) AS help, 'gauge' AS type
        )
    )"""
    # Cluster rows by day and device so that each file stores a device's labels only once.
    sort_keys = [F.to_date("snapshot_time"), "hostname", "gpu_uuid", "snapshot_time"]
    return repartition_for_expansion(
        snapshots, sort_keys, F.lit(len(SNAPSHOT_GAUGES))
    ).selectExpr(
        "'snapshots' AS job",
        "hostname AS instance",
        f"map_filter(map({label_args}), (key, text) -> text IS NOT NULL) AS labels",
        f"{samples_expr} AS samples",
    )

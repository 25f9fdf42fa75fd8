"""Shared metric names, label keys and alert thresholds."""

# Per-GPU gauges reported by the DCGM exporter on each host.
GPU_METRIC_PREFIX = "DCGM_"
GPU_UTIL = "DCGM_FI_DEV_GPU_UTIL"
MEM_COPY_UTIL = "DCGM_FI_DEV_MEM_COPY_UTIL"
GPU_TEMP = "DCGM_FI_DEV_GPU_TEMP"
POWER_USAGE = "DCGM_FI_DEV_POWER_USAGE"
FB_USED = "DCGM_FI_DEV_FB_USED"
FB_FREE = "DCGM_FI_DEV_FB_FREE"
SM_CLOCK = "DCGM_FI_DEV_SM_CLOCK"
MEM_CLOCK = "DCGM_FI_DEV_MEM_CLOCK"
XID_ERRORS = "DCGM_FI_DEV_XID_ERRORS"
ENGINE_ACTIVE = "DCGM_FI_PROF_GR_ENGINE_ACTIVE"
NVLINK_TOTAL = "DCGM_FI_DEV_NVLINK_BANDWIDTH_TOTAL"

# Maps wide-format output columns to gauge names. Column names include the unit.
GAUGES = {
    "util_pct": GPU_UTIL,
    "mem_util_pct": MEM_COPY_UTIL,
    "temp_c": GPU_TEMP,
    "power_w": POWER_USAGE,
    "used_mib": FB_USED,
    "free_mib": FB_FREE,
    "sm_clock_mhz": SM_CLOCK,
    "mem_clock_mhz": MEM_CLOCK,
    "xid": XID_ERRORS,
    "nvlink_mb": NVLINK_TOTAL,
    "engine_active": ENGINE_ACTIVE,
}

# Maps output columns to the exporter's label keys, which are case-sensitive.
LABELS = {
    "gpu_idx": "gpu",
    "gpu_uuid": "uuid",
    "device": "device",
    "model_name": "modelName",
    "host": "Hostname",
    "pci_bus_id": "pci_bus_id",
    "cloud": "cloud_provider",
    "region": "cloud_region",
}

# Resource attribute keys from the OpenTelemetry semantic conventions.
SERVICE_NAME_KEY = "service.name"
INSTANCE_KEY = "service.instance.id"
LOCATION_KEYS = {"cloud": "cloud.provider", "region": "cloud.region"}

# Default metric name filter and tags applied at ingest.
KEEP_PATTERN = "DCGM_.*"
FLEET_SERVICE = "gpu-fleet"
FLEET_TAGS = {SERVICE_NAME_KEY: FLEET_SERVICE, "service.namespace": "fleet.metrics"}

# Default alerting thresholds.
HOT_THRESHOLD_C = 85.0
RATED_CLOCK_MHZ = 1980.0
IDLE_THRESHOLD_PCT = 10.0
MEMORY_PRESSURE_RATIO = 0.80

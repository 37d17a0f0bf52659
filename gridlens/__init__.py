"""gridlens: energy-meter analytics on Spark.

Turns raw meter, building and weather data into clean, aligned tables; audits
them for missing, negative and absent readings; profiles load and its
variability; flags spikes; splits demand into base and peak; and forecasts the
size and hour of upcoming peaks, for whole fleets of meters in batch or as a
stream.

Every operator is a lazy ``DataFrame -> DataFrame`` function keyed by meter (or
unit endpoint), so one call covers a fleet and Catalyst plans the work.
"""

from gridlens.session import build_session, checkpoint_root, ensure_utc

__all__ = ["build_session", "checkpoint_root", "ensure_utc"]

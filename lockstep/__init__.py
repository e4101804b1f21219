"""Change data capture, online backfill and exact verification of keyed tables on Apache Spark."""

from lockstep.errors import ReplicationError
from lockstep.model import Fault, Field, Job, Source, Table
from lockstep.sources.replica import Replica

__all__ = ["Fault", "Field", "Job", "Replica", "ReplicationError", "Source", "Table"]

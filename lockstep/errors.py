"""Exceptions raised when a job is rejected. A rejected job leaves stored state unchanged."""

import re


class ReplicationError(Exception):
    """Base class for all replication errors."""

    @property
    def rule(self) -> str:
        """The snake_case error name used in reports, such as ``history_lost``."""
        return re.sub("(?<=.)(?=[A-Z])", "_", type(self).__name__).lower()


class UnsupportedTable(ReplicationError):
    """The table has a name, type or key that cannot be replicated."""


class SchemaMismatch(ReplicationError):
    """Two tables that must share a schema have different columns."""


class KeyViolation(ReplicationError):
    """A key column contains nulls or duplicates."""


class SourceChanged(ReplicationError):
    """The source system, generation or schema differs from the one pinned by the job."""


class SchemaDrift(SourceChanged):
    """The source table no longer matches the schema pinned by the job."""


class HistoryLost(ReplicationError):
    """The job's checkpoint is older than the retained log history."""


class DestinationNotEmpty(ReplicationError):
    """A new job's destination directory already contains data."""


class InvalidManifest(ReplicationError):
    """The planned chunks do not cover the key space exactly once."""


class IncompleteManifest(InvalidManifest):
    """No chunks are pending, but the completed chunks do not reach the upper key bound."""


class NotReady(ReplicationError):
    """A job or log is not in the state required by the requested step."""


class Inactive(NotReady):
    """The job has been deactivated, for example by a promotion."""


class NoProof(NotReady):
    """The second promotion phase was requested for jobs that have not passed the validation phase."""


class InvalidAttempt(NotReady):
    """The job has chunks to retry, but the next attempt name cannot be derived from the current one."""


class StaleWriter(ReplicationError):
    """A write would rewind a checkpoint or overwrite a newer version."""


class VerificationFailed(ReplicationError):
    """A newly written table differs from its source."""


class StoppedAtFault(ReplicationError):
    """A stream stopped at an invalid record after committing everything before it."""

"""Fleet safety and driver-assignment reporting on Apache Spark."""

from roadtally.operators.periods import InvalidPeriod, Period
from roadtally.rules import Rules
from roadtally.sources.tables import Fleet, Tables

__all__ = ["Fleet", "InvalidPeriod", "Period", "Rules", "Tables"]

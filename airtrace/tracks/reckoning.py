"""Dead reckoning: predict an aircraft's position from one report at the time of another.

A fix is a struct of a report's event time in microseconds (`clock`), its ECEF position in km, and
its velocity in km/s, which is null if the speed or the heading is missing or implausible.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from airtrace.functions.geo import AXES, to_ecef, to_ecef_velocity
from airtrace.functions.time import MICROS_PER_SECOND


@dataclass(frozen=True)
class MotionModel:
    """Error model for reported positions and dead reckoning. Speeds are in m/s.

    The errors are standard deviations, and a residual within `gate` of them counts as a close
    match. During climbs and descents the error in a reported speed can be much larger, up to
    `speed_slack`. Speeds above `max_speed` are treated as implausible.
    """

    position_metres: float = 50
    speed_error: float = 1.5
    speed_error_from_one_end: float = 25
    speed_error_blind: float = 100
    unseen_acceleration: float = 0.03
    gate: float = 5
    speed_slack: float = 50
    max_speed: float = 700

    def with_fix(self, reports: DataFrame, *extra_fields: str) -> DataFrame:
        """Add the `fix` struct column."""
        speed = f"IF(velocity <= {self.max_speed}, velocity, NULL)"
        ecef_exprs = {**to_ecef(), **to_ecef_velocity(speed, "true_track")}
        fields = ", ".join(
            ["unix_micros(time_position) AS clock", *ecef_exprs, *extra_fields]
        )
        return reports.withColumns(ecef_exprs).selectExpr(
            *reports.columns, f"struct({fields}) AS fix"
        )

    def miss(self, source: str, target: str) -> str:
        """Return SQL for the residual between the position predicted from `source` and `target`.

        The residual is a struct of x, y, z, their `variance` and the `seconds` between the fixes.
        The aircraft is assumed to move at the mean of the two velocities, and the variance grows
        with their difference. Swapping the fixes only reverses the residual's direction.
        """
        seconds = f"(({target}.clock - {source}.clock) * {1 / MICROS_PER_SECOND}D)"
        residuals, squared_velocity_diffs = [], []
        for axis in AXES:
            source_v = f"{source}.v{axis}"
            target_v = f"{target}.v{axis}"
            velocity = (
                f"coalesce(({source_v} + {target_v}) * 0.5D, {source_v}, {target_v}, 0)"
            )
            residuals.append(
                f"{source}.{axis} + {velocity} * {seconds} - {target}.{axis} AS {axis}"
            )
            squared_velocity_diffs.append(f"pow({source_v} - {target_v}, 2)")
        speed_variance = f"""coalesce({_squared_km_literal(self.speed_error)} + ({" + ".join(squared_velocity_diffs)}) / 12,
            nvl2(coalesce({source}.vx, {target}.vx),
                {_squared_km_literal(self.speed_error_from_one_end)}, {_squared_km_literal(self.speed_error_blind)}))"""
        variance = (
            f"{self.position_variance} + pow({seconds}, 2)"
            f" * ({speed_variance} + {_squared_km_literal(self.unseen_acceleration / 2)} * pow({seconds}, 2))"
        )
        return f"struct({', '.join(residuals)}, {variance} AS variance, abs({seconds}) AS seconds)"

    def surprise(self, residual: str) -> str:
        """Return SQL for the norm of a residual, in standard deviations."""
        return f"{_norm_expr(residual)} / {self._deviation(residual)}"

    def agrees(self, residual: str) -> str:
        """Return a SQL predicate for whether a residual is within `gate` standard deviations."""
        return f"({self.surprise(residual)} <= {self.gate})"

    def is_possible(self, residual: str) -> str:
        """Return a SQL predicate for whether speed errors alone could explain a residual."""
        tolerance_km = f"{self.speed_slack / 1000}D * {residual}.seconds"
        return f"({_norm_expr(residual)} <= {self.gate} * {self._deviation(residual)} + {tolerance_km})"

    def is_reachable(self, source: str, target: str) -> str:
        """Return a SQL predicate for whether one fix is reachable from the other at `max_speed`."""
        squared_distance = " + ".join(
            f"pow({target}.{axis} - {source}.{axis}, 2)" for axis in AXES
        )
        max_distance = f"{self.max_speed / 1000 / MICROS_PER_SECOND}D * abs({target}.clock - {source}.clock)"
        return f"(sqrt({squared_distance}) <= {max_distance})"

    @property
    def position_variance(self) -> str:
        return _squared_km_literal(self.position_metres)

    def _deviation(self, residual: str) -> str:
        return f"sqrt({residual}.variance + {self.position_variance})"


DEFAULT_MOTION = MotionModel()


def _norm_expr(vector: str) -> str:
    return f"sqrt({' + '.join(f'pow({vector}.{axis}, 2)' for axis in AXES)})"


def _squared_km_literal(metres: float) -> str:
    return f"{(metres / 1000) ** 2!r}D"

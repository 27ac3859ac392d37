"""Settings shared by the three collectors."""

from __future__ import annotations

from dataclasses import dataclass, replace

from shipgauge.functions.issues import PRODUCT_HEADING

_LOOKBACKS = (
    "deployment_lookback_hours",
    "pull_request_lookback_hours",
    "incident_lookback_hours",
)


@dataclass(frozen=True)
class CollectorSettings:
    """Filters that the collectors apply to polled records. Values are validated on construction.

    ``environments`` is a comma-separated allowlist; an empty list includes every environment. A
    lookback is the maximum age of a record at poll time, and ``None`` disables the limit.
    """

    environments: str = ""
    base_branch: str = "main"
    deployment_lookback_hours: int | None = 24
    pull_request_lookback_hours: int | None = 48
    incident_lookback_hours: int | None = 24
    product_heading: str = PRODUCT_HEADING

    def __post_init__(self) -> None:
        if not isinstance(self.environments, str):
            raise ValueError(
                f"environments must be comma-separated text: {self.environments!r}"
            )
        for name in ("base_branch", "product_heading"):
            value = getattr(self, name)
            if not isinstance(value, str) or not value.strip():
                raise ValueError(f"{name} must not be blank: {value!r}")
        for name in _LOOKBACKS:
            hours = getattr(self, name)
            if hours is not None and (type(hours) is not int or hours < 1):
                raise ValueError(
                    f"{name} must be a positive whole number or None: {hours!r}"
                )

    def without_lookback(self) -> CollectorSettings:
        return replace(self, **dict.fromkeys(_LOOKBACKS))


DEFAULT_SETTINGS = CollectorSettings()

"""Settings of a declaration run."""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass


@dataclass(frozen=True)
class DeclarationSettings:
    """Everything a declaration run is parameterised by.

    The defaults describe the calendar-2025 declaration for the Netherlands and
    Belgium: private-label articles only for the material reports, gross weights
    in grams with a 250 kg plausibility cap that is reported but not applied.
    """

    period_start: dt.date = dt.date(2025, 1, 1)
    period_end: dt.date = dt.date(2025, 12, 31)
    countries: tuple[str, ...] = ("NL", "BE")
    weight_cap_grams: int = 250_000
    business_model: str | None = "Private label"
    target_materials: tuple[str, ...] = ("polyester", "katoen", "viscose")
    # A property code carries material information when one of its
    # descriptions contains one of these words, ignoring case.
    discovery_keywords: tuple[str, ...] = ("materiaal", "material")
    # The composition property; its description is forced to this word so all
    # its rows share one label.
    composition_code: str = "Y02"
    composition_desc: str = "materiaal"
    main_material_label: str = "QBC - materiaal"
    use_capped_weight: bool = False

    @property
    def composition_label(self) -> str:
        return f"{self.composition_code} - {self.composition_desc}"

    @property
    def state_tag(self) -> str:
        """A folder name for maintained state: runs with any other setting keep state of their own."""
        return f"{self.period_tag}-{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"

    @property
    def period_tag(self) -> str:
        """Name of the period in written output, e.g. ``2025-01-01_2025-12-31``."""
        return f"{self.period_start.isoformat()}_{self.period_end.isoformat()}"


DEFAULT_SETTINGS = DeclarationSettings()

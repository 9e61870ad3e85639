"""Parameters of the duplicate report.

Every value the report depends on is a field here, so a caller can run the
same plans against another deployment's slugs, endpoints and link targets.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class LinkTemplates:
    """URL templates for spreadsheet links; ``{id}`` / ``{barcode}`` are replaced."""

    request_url: str = "https://example.com/requests/{id}"
    clinic_url: str = "https://example.com/clinics/{id}"
    crm_url: str = "https://example.com/crm/{id}"
    barcode_url: str = "https://example.com/search?q={barcode}"


@dataclass(frozen=True)
class ReportConfig:
    """Detection, enrichment and display parameters.

    lookback_days / max_gap_days: the lookback window before the report date
        and the largest rounded gap (days) between consecutive requests of one
        identity that still continues a group.
    panel_slugs: products whose groups are split again by their ordered test
        list (the multi-test panel products).
    transfer_endpoint: endpoint of kit-transfer patches, compared exactly.
    clinic_content_type: (app_label, model) of clinics in the polymorphic
        CRM-id link.
    flow_names: optional slug -> enum-name map for order flows; an unmapped
        slug is labelled from the slug itself.
    links / for_excel / show_names: display options of the formatted report.
    """

    lookback_days: int = 30
    max_gap_days: int = 30
    panel_slugs: tuple[str, ...] = ("drug_response_panel",)
    transfer_endpoint: str = "/sales/transfer-kits/"
    clinic_content_type: tuple[str, str] = ("healthcare", "clinic")
    flow_names: dict[str, str] = field(default_factory=dict)
    links: LinkTemplates = field(default_factory=LinkTemplates)
    for_excel: bool = True
    show_names: bool = False


DEFAULT_CONFIG = ReportConfig()

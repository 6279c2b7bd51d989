"""Billing configuration that varies between computing services."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """Configuration for the billing rules.

    Attributes:
        services: The services that deliver usage files, in the order their lines are billed.
        cluster_renames: Mapping from legacy cluster names to current names.
        unbilled_clusters: Clusters whose usage is non-billable unless a project override applies.
        test_cluster: The cluster covered by the dedicated test cluster report.
        subsidising_institution: The institution that pays a flat subsidy for its accounts.
        surcharged_hardware: Loaned hardware models. The first one that matches a line's SU type
            determines its surcharge, using the rate ``"<model> Charge"``.
        loaned_su_types: The SU types listed in the report for the hardware lender.
        uncredited_su_types: The SU types that are ineligible for the new-account credit.
        rate_overrides: Overrides for the rate table, keyed by rate name. None, zero and False
            fall back to the table's value.
    """

    services: tuple[str, ...] = (
        "ocp-test",
        "ocp-prod",
        "academic",
        "barcelona",
        "OpenStack",
        "Storage",
    )
    cluster_renames: Mapping[str, str] = field(
        default_factory=lambda: {
            "SITE": "stack",
            "SITE-OCP": "ocp-prod",
            "SITE-OCP-EDU": "academic",
        }
    )
    unbilled_clusters: tuple[str, ...] = ("ocp-test", "barcelona")
    test_cluster: str = "ocp-test"
    subsidising_institution: str = "Quillmoor University"
    surcharged_hardware: tuple[str, ...] = ("GPUA100SXM4", "GPUH100")
    loaned_su_types: tuple[str, ...] = (
        "OpenShift GPUA100SXM4",
        "OpenStack GPUA100SXM4",
        "OpenShift GPUH100",
        "BM GPUH100",
    )
    uncredited_su_types: tuple[str, ...] = (
        "OpenShift GPUA100SXM4",
        "OpenStack GPUA100SXM4",
        "OpenShift GPUH100",
        "OpenStack GPUH100",
    )
    rate_overrides: Mapping[str, Decimal | bool | None] = field(default_factory=dict)


DEFAULT_POLICY = Policy()

"""Verdict fields and rendering of alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadsense.functions import json as J

# Severity levels a verdict may carry, and the icon shown for each in the feed.
SEVERITY_ICONS = {"LOW": "🟢", "MEDIUM": "🟡", "HIGH": "🟠", "CRITICAL": "🔴"}
DEFAULT_ICON = "⚪"
UNKNOWN = "?"


def severity_icon(severity: Column) -> Column:
    """Icon for a severity; the default icon for anything else."""
    icons = F.create_map(*[x for k, v in SEVERITY_ICONS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(icons, severity), F.lit(DEFAULT_ICON))


def verdict_fields(alert_json: Column) -> Column:
    """struct(severity, explanation, recommended_action) from an ``alert_json`` member (VARIANT).

    An embedded object is used as is; a string is parsed whole as one JSON value,
    and text that does not parse becomes the explanation; an absent member counts
    as empty text. A verdict that is not an object gives '?', '' and ''.
    """

    def from_member(a: Column) -> Column:
        def from_text(text: Column) -> Column:
            def from_parsed(parsed: Column) -> Column:
                def from_verdict(v: Column) -> Column:
                    unparsed = text.isNotNull() & parsed.isNull()
                    is_obj = J.is_object(v)
                    sev = J.as_string(J.member(v, "severity"))
                    severity = F.when(is_obj & sev.isNotNull() & (sev != ""), F.upper(sev)).otherwise(F.lit(UNKNOWN))
                    explanation = F.coalesce(J.as_string(J.member(v, "explanation")), F.lit(""))
                    action = F.coalesce(J.as_string(J.member(v, "recommended_action")), F.lit(""))
                    return F.struct(
                        F.when(unparsed, F.lit(UNKNOWN)).otherwise(severity).alias("severity"),
                        F.when(unparsed, text).when(is_obj, explanation).otherwise(F.lit("")).alias("explanation"),
                        F.when(unparsed, F.lit("")).when(is_obj, action).otherwise(F.lit("")).alias("recommended_action"),
                    )

                return J.bind(F.when(text.isNotNull(), parsed).otherwise(a), from_verdict)

            return J.bind(J.parse_exact(text), from_parsed)

        return J.bind(F.when(a.isNull(), F.lit("")).when(J.is_string(a), J.as_string(a)), from_text)

    return J.bind(alert_json, from_member)


def render_message(icon: Column, kind: Column, vehicle_id: Column, severity: Column, explanation: Column, action: Column) -> Column:
    """``icon [KIND] vehicle  severity=SEV`` then optional why and action lines."""
    head = F.concat(icon, F.lit(" ["), kind, F.lit("] "), vehicle_id, F.lit("  severity="), severity)
    why = F.when(explanation != "", F.concat(F.lit("\n    why:    "), explanation)).otherwise(F.lit(""))
    act = F.when(action != "", F.concat(F.lit("\n    action: "), action)).otherwise(F.lit(""))
    return F.concat(head, why, act)


def render_unparseable(kind: Column, value: Column) -> Column:
    return F.concat(F.lit("["), kind, F.lit("] (unparseable) "), value)

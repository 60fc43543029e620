"""Converters for Prometheus JMX and Graphite exporter YAML configurations, so existing rules can be reused."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from lakeweir.telemetry.jmx import BeanFilter, RuleSet, Subject
from lakeweir.telemetry.rules import Rule


def convert_jmx_config(config: Mapping[str, Any]) -> RuleSet:
    """Convert a parsed JMX exporter configuration to a rule set.

    Patterns may match anywhere in ``domain<key=value, key=value><composite>attribute: value``. Rules are
    evaluated once per name rather than per reading, so numeric values appear in that string as ``0``. A
    ``value`` that references a capture group resolves to the reading's value, including its fractional part.
    """
    bean_filter = BeanFilter(
        allow=tuple(
            config.get("includeObjectNames") or config.get("whitelistObjectNames") or ()
        ),
        deny=tuple(
            config.get("excludeObjectNames") or config.get("blacklistObjectNames") or ()
        ),
    )
    return RuleSet(
        rules=tuple(_convert_jmx_rule(entry) for entry in config.get("rules", ())),
        beans=bean_filter,
        lowercase_metrics=bool(config.get("lowercaseOutputName")),
        lowercase_labels=bool(config.get("lowercaseOutputLabelNames")),
    )


def convert_graphite_config(config: Mapping[str, Any]) -> list[Rule]:
    """Convert the glob and regex ``mappings`` of a parsed Graphite exporter configuration to rules."""
    default_match_type = config.get("defaults", {}).get("match_type", "glob")
    rules = []
    for entry in config.get("mappings", ()):
        if entry.get("action", "map") != "map":
            raise ValueError(f"Only mappings that map are supported, not {entry!r}")
        if entry.get("match_type", default_match_type) == "regex":
            pattern = f".*?(?:{entry['match']}).*"
        else:
            pattern = "([^.]*)".join(map(re.escape, entry["match"].split("*")))
        rules.append(
            Rule(
                pattern,
                _normalize_template(entry["name"]),
                _convert_labels(entry),
                "gauge",
            )
        )
    return rules


def _convert_jmx_rule(entry: Mapping[str, Any]) -> Rule:
    if "name" not in entry:
        raise ValueError(f"Every rule needs a name, unlike {entry!r}")
    value = str(entry.get("value", "$"))
    return Rule(
        pattern=f".*(?:{entry.get('pattern', '')}).*",
        name=_normalize_template(entry["name"]),
        labels=_convert_labels(entry),
        kind=entry.get("type", "untyped").lower(),
        value=None if "$" in value else value,
        factor=float(entry.get("valueFactor", 1)),
        subject=(
            Subject.EXPORTER_SNAKE_CASE
            if entry.get("attrNameSnakeCase")
            else Subject.EXPORTER
        ),
    )


def _convert_labels(entry: Mapping[str, Any]) -> dict[str, str]:
    return {
        _normalize_template(name): _normalize_template(value)
        for name, value in (entry.get("labels") or {}).items()
    }


def _normalize_template(template: object) -> str:
    return re.sub(r"\$\{(\d+)\}", r"$\1", str(template))

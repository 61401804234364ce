"""Templates for detecting license notices in text."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """The standard wording of a license notice. A matching text must contain its ``key_phrases`` verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]

    @classmethod
    def phrase(cls, label: str, text: str) -> Template:
        return cls(label, text, (text,))


# Phrases that identify a license family anywhere in a text.
FAMILY_PHRASES = (
    Template.phrase("cc-by", "cc by"),
    Template.phrase("gpl", "general public license"),
    Template.phrase("reserved", "all rights reserved"),
)


def _gnu_templates(label: str, name: str, version: str) -> tuple[Template, ...]:
    terms_clause = f"under the terms of the {name} as published by the Free Software Foundation, either version {version}"
    return (
        Template(
            label,
            f"you can redistribute it and/or modify it {terms_clause}",
            (name, f"version {version}"),
        ),
        Template(
            label,
            f"licensed under the {name}, version {version}",
            (name, f"version {version}"),
        ),
    )


def _creative_commons_templates(code: str, name: str) -> tuple[Template, ...]:
    long_form = f"This work is licensed under a Creative Commons {name} 4.0 International License"
    return (
        Template(
            f"cc-{code.lower()}-4.0",
            f"licensed under CC {code} 4.0",
            (f"CC {code} 4.0",),
        ),
        Template(
            f"cc-{code.lower()}-4.0", long_form, ("Creative Commons", f"{name} 4.0")
        ),
    )


# The standard notices and opening sentences of common public licenses, labelled by their SPDX identifiers.
LICENSE_NOTICES = (
    *_gnu_templates("agpl-3.0", "GNU Affero General Public License", "3"),
    *_gnu_templates("gpl-2.0", "GNU General Public License", "2"),
    *_gnu_templates("gpl-3.0", "GNU General Public License", "3"),
    *_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu_templates("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_creative_commons_templates("BY", "Attribution"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_templates("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    *_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template("cc0-1.0", "marked with CC0 1.0 Universal", ("CC0 1.0",)),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template("mit", "released under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
        ("is hereby granted", "free of charge", "associated documentation files"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = FAMILY_PHRASES + LICENSE_NOTICES

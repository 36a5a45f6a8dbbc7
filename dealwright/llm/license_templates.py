"""Templates for the license scanner: public license names and their notices."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A labelled license text that matches only if all its key phrases appear verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


def _phrase_template(label: str, text: str) -> LicenseTemplate:
    return LicenseTemplate(label, text, (text,))


# Names that identify a license family regardless of version.
FAMILY_NAMES = (
    _phrase_template("mit", "MIT License"),
    _phrase_template("apache", "Apache License"),
    _phrase_template("gpl", "General Public License"),
)

# Short notices and the opening words of standard headers, labelled by SPDX identifier if any.
NOTICES = (
    _phrase_template("agpl-3.0", "GNU Affero General Public License"),
    _phrase_template("all-rights-reserved", "All rights reserved"),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "Version 2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    _phrase_template("cc-by-4.0", "CC BY 4.0"),
    _phrase_template("cc-by-4.0", "Creative Commons Attribution 4.0"),
    _phrase_template("cc-by-nc-4.0", "CC BY-NC 4.0"),
    _phrase_template("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    _phrase_template("cc-by-nd-4.0", "CC BY-ND 4.0"),
    _phrase_template("cc-by-sa-4.0", "CC BY-SA 4.0"),
    _phrase_template("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    _phrase_template("cc0-1.0", "CC0 1.0"),
    LicenseTemplate(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation; either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    _phrase_template("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        ("is hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = FAMILY_NAMES + NOTICES

"""License wordings in template markup.

Wording outside the markup is mandatory. ``[[ ... ]]`` encloses wording that may be missing,
``{{n}}`` stands for up to n words of any kind, such as names, years or versions. Case,
punctuation and line breaks don't matter.

The long license texts lie in ``license_texts``, without the advice on how to apply them that
follows their terms. Places where published editions differ, such as addresses, are marked up."""

import pkgutil


def _text(name: str) -> list[str]:
    return [pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode()]


def _gnu_notices(name: str, version: str) -> list[str]:
    """The usual notices that put a program under a version of a GNU license."""
    published = "[[as published by the Free Software Foundation]]"
    granted = "redistribute {{3}} and/or modify {{3}} under the terms of"
    # "Licensed under version ..." is no notice: the licenses speak of each other in these words.
    return [f"{granted} version {version} of the GNU {name}",
            *(f"{start} the GNU {name} {rest}" for start in (granted, "licensed under [[the terms of]]")
              for rest in (f"{published} [[either]] version {version}", f"version {version} {published}"))]


#: Short phrases that name a license, by label.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

#: Notices and full license texts, by SPDX-like label.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license [[version]] 2 0 {{12}}"],
    "gpl-3.0": _gnu_notices("General Public License", "3"),
    "gpl-2.0": _gnu_notices("General Public License", "2"),
    "lgpl-3.0": _gnu_notices("Lesser General Public License", "3"),
    "lgpl-2.1": _gnu_notices("Lesser General Public License", "2.1"),
    "lgpl-2.0": _gnu_notices("Library General Public License", "2"),
    "agpl-3.0": _gnu_notices("Affero General Public License", "3"),
    "mpl-2.0": ["subject to the terms of the Mozilla Public License [[v.]] [[version]] 2.0",
                "licensed under [[the terms of]] the Mozilla Public License [[v.]] [[version]] 2.0"],
    "cc-by-4.0": ["licensed under [[a]] [[the]] cc by 4 0",
                  "licensed under {{1}} Creative Commons Attribution 4.0 International"],
    "cc-by-nc-4.0": ["licensed under [[a]] [[the]] cc by nc 4 0",
                     "licensed under {{1}} Creative Commons Attribution-NonCommercial 4.0 International"],
    "cc-by-sa-4.0": ["licensed under [[a]] [[the]] cc by sa 4 0",
                     "licensed under {{1}} Creative Commons Attribution-ShareAlike 4.0 International"],
    "mit-notice": ["released under the mit license", "licensed under the mit license"],
    "apache-2.0-text": _text("apache-2.0"),
    "gpl-3.0-text": _text("gpl-3.0"),
    "gpl-2.0-text": _text("gpl-2.0"),
    "lgpl-3.0-text": _text("lgpl-3.0"),
    "lgpl-2.1-text": _text("lgpl-2.1"),
    "mpl-2.0-text": _text("mpl-2.0"),
    # The paragraph that sets this license apart from the GNU General Public License.
    "agpl-3.0-text": ["""Notwithstanding any other provision of this License, if you modify the Program, your modified
        version must prominently offer all users interacting with it remotely through a computer network (if your
        version supports such interaction) an opportunity to receive the Corresponding Source of your version by
        providing access to the Corresponding Source from a network server at no charge, through some standard or
        customary means of facilitating copying of software."""],
    "mit-text": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice [[(including the next
        paragraph)]] shall be included in all copies or substantial portions of the Software."""],
    "isc-text": ["""Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies."""],
    "bsd-text": ["""Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: {{1}} Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. {{1}} Redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution."""],
}

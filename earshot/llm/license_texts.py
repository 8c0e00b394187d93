"""Default phrases and templates for the license scan."""

# License names, mapped to their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences from the standard texts and notices of common licenses, mapped to their labels. Where
# variants differ by one word, the template is short enough that every word must match.
TEMPLATES = {
    "Affero General Public License": "agpl",
    "All rights reserved": "all-rights-reserved",
    "Licensed under the Apache License, Version 2.0": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met": "bsd",
    "Creative Commons Attribution License": "cc-by",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 Public Domain Dedication": "cc0",
    "This work is licensed under the GNU General Public License": "gpl",
    "You can redistribute it and/or modify it under the terms of the GNU General Public License as"
    " published by the Free Software Foundation": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted": "isc",
    "Lesser General Public License": "lgpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "Under the MIT License": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

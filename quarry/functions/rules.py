"""Sensitive-data rules (Java regex syntax) and the word lists of the text jobs."""

from __future__ import annotations

from quarry.functions.text import WS

# Built-in rules for secrets and personal data in free text, in the order
# they are reported: name -> pattern.
TEXT_RULES = {
    "api_key": r"sk-[A-Za-z0-9]{10,}",
    "cloud_key": r"AKIA[0-9A-Z]{16}",
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "ipv4": r"\b\d{1,3}(\.\d{1,3}){3}\b",
    "win_path": r"[A-Za-z]:\\[^\n\r]*",
    "password": r"(?i)password\s*=\s*.+",
    "token": r"(?i)token\s*=\s*.+",
}

# Secrets that can be revoked: name -> pattern, whose last group is the secret itself.
SECRET_RULES = {
    "api_key": r"(sk-[A-Za-z0-9]{10,})",
    "cloud_key": r"(AKIA[0-9A-Z]{16})",
    "password": rf"""(?iu)password{WS}*={WS}*["']?([^{WS[1:-1]}<"'\\]+)""",
    "token": rf"""(?iu)token{WS}*={WS}*["']?([^{WS[1:-1]}<"'\\]+)""",
}

# Case-sensitive literal terms that also mark a document as sensitive.
LITERAL_TERMS = ["CONFIDENTIAL", "internal only"]

# Rules for screen text read from video frames: name -> pattern.
SCREEN_RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "phone": r"\+?\d[\d\-\s]{7,}\d",
    "id": r"(?i)(?:PAN|AADHAAR|PASSPORT|SSN|EMPID)\s*[:\-]?\s*[A-Z0-9\-]{4,}",
}

# Minimum length of a screen-text token before the screen rules apply.
SCREEN_MIN_LEN = 10

# Java flags giving Python semantics: Unicode \d \s \b \w (U) and '.' that
# stops only at \n (d).
PY_FLAGS = "(?Ud)"

# Words dropped from thumbnail headlines (compared ignoring case).
HEADLINE_STOP_WORDS = [
    "the", "a", "an", "and", "or", "to", "for", "of", "in", "on", "with", "using", "from",
    "by", "how", "what", "why", "this", "that", "your", "you", "my", "is", "are", "be",
]

# Words moved to the front of a thumbnail headline, in this order.
HEADLINE_PRIORITY = ["n8n", "youtube", "automation", "ai", "agent", "workflow", "fastapi", "aws"]

# Default target keywords of the SEO check, in order.
SEO_KEYWORDS = ["vector search", "Spark", "SPARK", "données"]

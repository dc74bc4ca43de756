"""Default event lists, enums and thresholds.

Each list is a keyword default of the operator that uses it; callers may pass their own.
"""

from __future__ import annotations

import datetime as dt

# Default run date: the day after the last full day of events.
DEFAULT_AS_OF = dt.date(2025, 10, 13)

# Device id sent by many real devices that hide their identity (32 zeros).
PLACEHOLDER_DEVICE = "0" * 32

# Automatic SDK events; every other name is a "custom" event for the consent rules.
NON_CUSTOM_EVENTS = ["first_open", "consent_granted", "consent_declined", "app_open",
                     "session_start", "screen_view"]

# Null-identifier check: key events by priority.
NULL_ID_P0_EVENTS = ["payment_completed", "claim_submitted", "claim_approved",
                     "login_success", "signup_completed"]
NULL_ID_P1_EVENTS = ["purchase_initiated", "payment_failed", "claim_started",
                     "document_uploaded", "onboarding_completed", "logout"]

# Deprecated event names the naming check and rule CF-02 flag.
DEPRECATED_EVENTS = ["submit_claim", "notif_clicked", "documentUploaded",
                     "payment_screen_view", "user_registered", "step_done"]

# Names the naming check never inspects.
NAMING_EXEMPT_EVENTS = ["app_open", "session_start", "first_open", "screen_view",
                        "user_engagement", "os_update", "app_update", "consent_granted",
                        "consent_declined"]

# Names left out of platform parity.
PARITY_EXCLUDED_EVENTS = ["user_engagement", "os_update", "app_update"]

# Conversion events that are P0 in the parity check (others are P1).
PARITY_P0_EVENTS = ["payment_completed", "claim_submitted", "login_success", "signup_completed"]

# Automatic events left out of the daily volume series.
VOLUME_EXCLUDED_EVENTS = ["user_engagement", "screen_view", "session_start", "app_open",
                          "os_update", "app_update"]

# Volume anomaly priorities (all other names are P2).
ANOMALY_P0_EVENTS = ["payment_completed", "claim_submitted", "login_success",
                     "signup_completed", "consent_granted"]
ANOMALY_P1_EVENTS = ["purchase_initiated", "payment_failed", "onboarding_step_completed",
                     "claim_started", "document_uploaded"]

# Claim funnel events.
FUNNEL_EVENTS = ["claim_started", "claim_step_completed", "document_uploaded",
                 "claim_submitted"]

# Enumerations checked by the format rules.
AUTH_METHODS = ["email", "google", "apple", "sms"]
ERROR_TYPES = ["auth_error", "network_timeout", "validation_failed", "server_error",
               "permission_denied", "session_expired", "file_too_large", "unsupported_format",
               "payment_declined", "unknown"]
CLAIM_TYPES = ["property", "vehicle", "health", "travel"]
VALID_PLATFORMS = ["IOS", "ANDROID"]

# Deprecated parameter keys and their successors.
PARAM_RENAMES = {"uid": "user_id", "txn": "transaction_id", "step": "step_index",
                 "notif_id": "campaign_id"}

# Parameter keys that must never carry personal data.
PII_DENIED_KEYS = ["first_name", "last_name", "full_name", "name", "email", "phone",
                   "phone_number", "address", "street", "postcode", "query_text",
                   "search_term"]

# Personal-data patterns: an e-mail address, and a phone number of nine or more digits.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}"
PHONE_PATTERN = r"\+?[0-9](?:[ .-]?[0-9]){8,}"

# Event names must be lower-case letters, digits and underscores.
NON_SNAKE_PATTERN = "[^a-z0-9_]"

# Funnel alert thresholds (percent, minutes) and the overall-conversion baseline.
FUNNEL_BASELINE_CVR = 64.0

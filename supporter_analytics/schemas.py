"""Declared input schemas.

Each input is read and then selected and cast by column name against these
types, so a source that stores a column differently (strings from a CSV, a
wider integer) still yields the types the transforms are written for.
Timestamps are zone-less wall-clock times (``timestamp_ntz``); money is
``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ADDRESS = _struct(
    ("city", StringType()),
    ("state", StringType()),
    ("zip", StringType()),
    ("datemodified", TimestampNTZType()),
)

ACTIVIST_CODE = _struct(
    ("activistcodename", StringType()),
    ("datecreated", TimestampNTZType()),
)

SOFT_CREDIT = _struct(
    ("attributedvanid", LongType()),
    ("amountattributed", MONEY),
    ("datesuppressed", TimestampNTZType()),
)

SIGNUP_STATUS = _struct(
    ("eventstatusname", StringType()),
    ("datecreated", TimestampNTZType()),
)

CONTACTS = _struct(
    ("vanid", LongType()),
    ("firstname", StringType()),
    ("lastname", StringType()),
    ("organizationcontactofficialname", StringType()),
    ("organizationcontactcommonname", StringType()),
    ("phone", StringType()),
    ("datecreated", TimestampNTZType()),
    ("addresses", ArrayType(ADDRESS)),
    ("activist_codes", ArrayType(ACTIVIST_CODE)),
)

CONTRIBUTIONS = _struct(
    ("contactscontributionid", LongType()),
    ("vanid", LongType()),
    ("datereceived", TimestampNTZType()),
    ("amount", MONEY),
    ("financialprogramid", IntegerType()),
    ("contributionstatusid", IntegerType()),
    ("contributionstatusname", StringType()),
    ("datecanceled", TimestampNTZType()),
    ("soft_credits", ArrayType(SOFT_CREDIT)),
)

EMAIL_SUBSCRIPTIONS = _struct(
    ("emailsubscriptionid", LongType()),
    ("vanid", LongType()),
    ("email", StringType()),
    ("committeeid", IntegerType()),
    ("datecreated", TimestampNTZType()),
    ("dateunsubscribed", TimestampNTZType()),
    ("dateresubscribed", TimestampNTZType()),
)

ORG_EVENTS = _struct(
    ("eventid", LongType()),
    ("eventname", StringType()),
    ("dateoffsetbegin", TimestampNTZType()),
    ("committeename", StringType()),
    ("datesuppressed", TimestampNTZType()),
)

EVENT_SIGNUPS = _struct(
    ("eventsignupid", LongType()),
    ("eventid", LongType()),
    ("vanid", LongType()),
    ("eventrolename", StringType()),
    ("datetimeoffsetbegin", TimestampNTZType()),
    ("datesuppressed", TimestampNTZType()),
    ("statuses", ArrayType(SIGNUP_STATUS)),
)

BROADCASTS = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("sent_at", TimestampNTZType()),
    ("campaign_id", IntegerType()),
    ("body", StringType()),
)

TEXT_MESSAGES = _struct(
    ("id", LongType()),
    ("direction", StringType()),
    ("broadcast_id", LongType()),
    ("conversation_id", LongType()),
    ("member_id", LongType()),
    ("campaign_id", IntegerType()),
    ("p2p_id", LongType()),
    ("status", StringType()),
    ("error_code", IntegerType()),
    ("is_opt_out", BooleanType()),
    ("sent_at", TimestampNTZType()),
    ("body", StringType()),
)

FLOW_ACTIONS = _struct(
    ("id", LongType()),
    ("member_id", LongType()),
    ("incoming_message_id", LongType()),
    ("campaign_id", IntegerType()),
    ("action_type", StringType()),
    ("created_at", TimestampNTZType()),
)

MEMBER_LINKS = _struct(
    ("link_id", LongType()),
    ("broadcast_id", LongType()),
    ("member_id", LongType()),
    ("campaign_id", IntegerType()),
    ("url", StringType()),
    ("was_visited", BooleanType()),
)

TEXT_MEMBERS = _struct(
    ("id", LongType()),
    ("campaign_id", IntegerType()),
    ("phone_number", StringType()),
    ("created_at", TimestampNTZType()),
    ("opt_in", BooleanType()),
    ("opt_out_date", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
    ("group_ids", ArrayType(LongType())),
)

RELATIONSHIP_INPUT = _struct(
    ("primary_contact_vanid", StringType()),
    ("secondary_contact_vanid", StringType()),
    ("relationship_type_id", StringType()),
)

CONTACT_CHANGES = _struct(
    ("VanID", LongType()),
    ("FirstName", StringType()),
    ("LastName", StringType()),
    ("Phone", StringType()),
    ("PhoneOptInStatus", DoubleType()),
    ("DateCreated", StringType()),
    ("changed_at", TimestampNTZType()),
    ("changed_by_self", BooleanType()),
)

RELATIONSHIP_ERRORS = _struct(
    ("errored_at", StringType()),
    ("primary_vanid", LongType()),
    ("secondary_vanid", LongType()),
    ("relationship_id", LongType()),
    ("error", StringType()),
)

TABLES: dict[str, StructType] = {
    "contacts": CONTACTS,
    "contributions": CONTRIBUTIONS,
    "email_subscriptions": EMAIL_SUBSCRIPTIONS,
    "org_events": ORG_EVENTS,
    "event_signups": EVENT_SIGNUPS,
    "broadcasts": BROADCASTS,
    "text_messages": TEXT_MESSAGES,
    "flow_actions": FLOW_ACTIONS,
    "member_links": MEMBER_LINKS,
    "text_members": TEXT_MEMBERS,
    "relationship_input": RELATIONSHIP_INPUT,
    "contact_changes": CONTACT_CHANGES,
    "relationship_errors": RELATIONSHIP_ERRORS,
}

"""Contact cleansing jobs over the current leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.operators import contacts
from staylake.plans.model import RentalModel


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest first and last names, cleansed and title-cased, per lead."""
    return contacts.clean_names(RentalModel(spark, data_dir).current_leads)


def clean_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest emails trimmed, lower-cased and validated, per lead."""
    return contacts.clean_emails(RentalModel(spark, data_dir).current_leads)


def clean_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest phones as ``+`` and digits, per lead."""
    return contacts.clean_phones(RentalModel(spark, data_dir).current_leads)


def guest_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guest id hashed from the cleaned contact, per lead."""
    return contacts.guest_identity(RentalModel(spark, data_dir).current_leads)


def latest_thread_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email found in each thread's newest message that contains one."""
    return RentalModel(spark, data_dir).thread_emails


def load_calling_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calling-code seed with its validation patterns repaired."""
    return RentalModel(spark, data_dir).calling_codes


def _cleaned_phones(m: RentalModel) -> DataFrame:
    return contacts.clean_phones(m.current_leads)


def phone_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calling code, country and local number of each cleaned guest phone."""
    m = RentalModel(spark, data_dir)
    phones = _cleaned_phones(m).filter(F.col("phone").isNotNull())
    return contacts.phone_country(phones, m.calling_codes).select(
        "uid", "phone", "calling_code", "country_name", "local_number")


def phone_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each lead's guest phone fits its country's numbering pattern."""
    m = RentalModel(spark, data_dir)
    return contacts.phone_validity(_cleaned_phones(m), m.calling_codes).select("uid", "is_valid")

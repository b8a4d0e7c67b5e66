"""Which rides belong to the same person, though every booking may carry a new passenger id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.components import connected_components
from tarmac.plans import inputs


def passenger_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's person, found from shared e-mails and phones (see ``resolve_people``)."""
    return resolve_people(inputs.rides_table(spark, data_dir))


def resolve_people(rides: DataFrame) -> DataFrame:
    """Rides that share an e-mail or a phone, directly or through others, belong to one person.

    E-mails compare without case and surrounding white space, phones by their digits. ``person_id`` is the person's
    smallest ride_id; a ride without any contact is a person of its own. ``rides`` has one row per ride_id.

    The links run between contacts, not rides: a contact shared by very many rides is one node.
    """
    email = F.lower(F.btrim("passenger_email", F.lit(" \t\r\n")))
    phone = F.regexp_replace("passenger_phone", "[^0-9]", "")
    known = rides.select("ride_id", F.when(email != "", F.concat(F.lit("e-mail "), email)).alias("email"),
                         F.when(phone != "", F.concat(F.lit("phone "), phone)).alias("phone"))
    links = known.where("email is not null and phone is not null").select(F.col("email").alias("a"), F.col("phone").alias("b"))
    roots = connected_components(links.distinct()).withColumnRenamed("node", "contact")

    by_contact = known.select("ride_id", F.coalesce("email", "phone", F.concat(F.lit("ride "), "ride_id")).alias("contact"))
    contacts = (by_contact.groupBy("contact").agg(F.min("ride_id").alias("first_ride"), F.count(F.lit(1)).alias("n"))
                .join(roots, "contact", "left").withColumn("root", F.coalesce("root", "contact")))
    people = contacts.groupBy("root").agg(F.min("first_ride").alias("person_id"), F.sum("n").alias("person_rides"))
    person_of = contacts.select("contact", "root").join(people, "root").drop("root")
    return by_contact.join(person_of, "contact").select("ride_id", "person_id", "person_rides")

"""Financial reports. Each cost is rounded to cents before aggregation, so all reports reconcile to the cent."""

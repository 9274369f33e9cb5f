"""Appointment slot pipelines for raw booking service polls and the users waiting for available slots."""

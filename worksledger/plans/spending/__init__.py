"""Spending analysis by place, by contractor and over time."""

"""Models trained on cleaned trips: tariffs, durations, tips, demand, zone types and anomalies."""

"""Plans for cluster polls, pushed metrics, JMX bean readings and job runs."""

"""Models and jobs: staff identity, service-desk marts, CRM and HR,
reports, checks and scheduled builds."""

"""DataFrame -> DataFrame operators of the referral programme."""

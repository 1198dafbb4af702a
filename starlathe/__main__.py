from starlathe.cli import main

main()
